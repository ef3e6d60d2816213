WITH report AS (@compliance_report@)
SELECT fleet_risk_score, CAST(count(*) AS BIGINT) AS months, CAST(count(DISTINCT system_id) AS BIGINT) AS systems
FROM report GROUP BY 1
