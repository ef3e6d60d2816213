WITH report AS (@compliance_report@)
SELECT year, month, make_date(year, month, 1) AS period,
    CAST(count(DISTINCT system_id) AS BIGINT) AS systems,
    avg(fleet_risk_score)::DOUBLE AS mean_score,
    avg(CASE WHEN overall_status = 'COMPLIANT' THEN 1.0 ELSE 0.0 END)::DOUBLE AS compliant_share,
    CAST(count(*) FILTER (WHERE overall_status = 'BREACH') AS BIGINT) AS breaches,
    sum(energy_actual_kwh) AS energy_actual_kwh, sum(energy_expected_kwh) AS energy_expected_kwh,
    CAST(sum(total_incidents) AS BIGINT) AS tickets, CAST(sum(open_incidents) AS BIGINT) AS open_tickets
FROM report GROUP BY year, month
