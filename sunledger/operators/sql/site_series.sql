WITH report AS (@compliance_report@),
pick AS (SELECT system_id FROM report GROUP BY 1 ORDER BY count(*) DESC, system_id LIMIT 1)
SELECT make_date(year, month, 1) AS period, uptime_pct * 100.0 AS uptime_pct_100, uptime_sla_pct * 100.0 AS sla_pct_100,
    energy_actual_kwh, energy_expected_kwh
FROM report WHERE system_id = (SELECT system_id FROM pick) ORDER BY period
