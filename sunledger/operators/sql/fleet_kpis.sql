WITH snap AS (@latest_snapshot@)
SELECT
    CAST(count(DISTINCT system_id) AS BIGINT) AS total_systems,
    100.0 * avg(CASE WHEN overall_status = 'COMPLIANT' THEN 1.0 ELSE 0.0 END)::DOUBLE AS pct_compliant,
    CAST(count(*) FILTER (WHERE overall_status = 'BREACH') AS BIGINT) AS active_breaches,
    avg(fleet_risk_score)::DOUBLE AS avg_risk_score
FROM snap
