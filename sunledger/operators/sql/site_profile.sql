WITH report AS (@compliance_report@),
pick AS (SELECT system_id FROM report GROUP BY 1 ORDER BY count(*) DESC, system_id LIMIT 1),
r AS (SELECT *, row_number() OVER (PARTITION BY system_id ORDER BY year, month) AS rn FROM report WHERE system_id = (SELECT system_id FROM pick))
SELECT system_id, site_location, dc_capacity_kw, uptime_sla_pct, response_time_hrs, resolution_time_hrs FROM r WHERE rn = 1
