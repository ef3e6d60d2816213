WITH report AS (@compliance_report@)
SELECT CASE WHEN dc_capacity_kw IS NULL THEN 'unknown' WHEN dc_capacity_kw > 50 THEN 'large' ELSE 'small' END AS size_class,
    year, CAST(count(*) AS BIGINT) AS months, CAST(count(DISTINCT system_id) AS BIGINT) AS systems,
    avg(CASE WHEN overall_status = 'COMPLIANT' THEN 1.0 ELSE 0.0 END)::DOUBLE AS compliant_share,
    avg(CASE WHEN uptime_status = 'BREACH' THEN 1.0 ELSE 0.0 END)::DOUBLE AS uptime_breach_share,
    avg(CASE WHEN energy_status = 'BREACH' THEN 1.0 ELSE 0.0 END)::DOUBLE AS energy_breach_share
FROM report GROUP BY 1, 2
