WITH report AS (SELECT make_date(year, month, 1) AS period, * FROM (@compliance_report@))
SELECT
    max(period) AS period, system_id,
    arg_max(year, period) AS year, arg_max(month, period) AS month,
    arg_max(system_name, period) FILTER (WHERE system_name IS NOT NULL) AS system_name,
    arg_max(site_location, period) FILTER (WHERE site_location IS NOT NULL) AS site_location,
    arg_max(dc_capacity_kw, period) FILTER (WHERE dc_capacity_kw IS NOT NULL) AS dc_capacity_kw,
    arg_max(uptime_pct, period) FILTER (WHERE uptime_pct IS NOT NULL) AS uptime_pct,
    arg_max(uptime_status, period) AS uptime_status,
    arg_max(energy_actual_kwh, period) FILTER (WHERE energy_actual_kwh IS NOT NULL) AS energy_actual_kwh,
    arg_max(energy_expected_kwh, period) FILTER (WHERE energy_expected_kwh IS NOT NULL) AS energy_expected_kwh,
    arg_max(energy_status, period) AS energy_status,
    arg_max(overall_status, period) AS overall_status,
    arg_max(uptime_sla_pct, period) FILTER (WHERE uptime_sla_pct IS NOT NULL) AS uptime_sla_pct,
    arg_max(response_time_hrs, period) FILTER (WHERE response_time_hrs IS NOT NULL) AS response_time_hrs,
    arg_max(resolution_time_hrs, period) FILTER (WHERE resolution_time_hrs IS NOT NULL) AS resolution_time_hrs,
    arg_max(total_incidents, period) AS total_incidents,
    arg_max(open_incidents, period) AS open_incidents,
    arg_max(response_breach_rate, period) AS response_breach_rate,
    arg_max(resolution_breach_rate, period) AS resolution_breach_rate,
    arg_max(fleet_risk_score, period) AS fleet_risk_score
FROM report GROUP BY system_id
