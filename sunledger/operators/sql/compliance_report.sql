WITH months AS (
    SELECT s.system_public_name AS system_name, s.site_location, s.dc_capacity_kw,
        c.uptime_sla_pct, c.response_time_hrs, c.resolution_time_hrs, v.*
    FROM (@compliance_summary@) v JOIN sites s USING (system_id) JOIN contracts c USING (system_id)
), with_tickets AS (
    SELECT months.*, coalesce(total_incidents, 0) AS total_incidents, coalesce(open_incidents, 0) AS open_incidents,
        coalesce(response_breach_rate, 0) AS response_breach_rate, coalesce(resolution_breach_rate, 0) AS resolution_breach_rate
    FROM months LEFT JOIN (@ticket_metrics@) t USING (system_id, year, month)
)
SELECT system_id, year, month, system_name, site_location, dc_capacity_kw, uptime_pct, uptime_status,
    energy_actual_kwh, energy_expected_kwh, energy_status, overall_status,
    uptime_sla_pct, response_time_hrs, resolution_time_hrs,
    total_incidents, open_incidents, response_breach_rate, resolution_breach_rate,
    greatest(0, 100 - list_sum([CASE status WHEN 'BREACH' THEN 30 WHEN 'AT_RISK' THEN 15 ELSE 0 END FOR status IN [uptime_status, energy_status]])
        - 10 * ((response_breach_rate > 0.2)::int + (resolution_breach_rate > 0.2)::int)) AS fleet_risk_score
FROM with_tickets
ORDER BY system_id, year, month
