WITH report AS (@compliance_report@)
SELECT site_location, year, month, CAST(count(DISTINCT system_id) AS BIGINT) AS systems,
    sum(energy_actual_kwh) AS energy_actual_kwh, sum(energy_expected_kwh) AS energy_expected_kwh,
    CAST(count(*) FILTER (WHERE overall_status = 'BREACH') AS BIGINT) AS breaches,
    avg(fleet_risk_score)::DOUBLE AS avg_score
FROM report GROUP BY 1, 2, 3
