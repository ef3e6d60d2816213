WITH judged AS (
    SELECT system_id, year(measured_on) AS year, month(measured_on) AS month, coalesce(status = 'online', false) AS up,
        NOT up AND EXISTS (
            FROM incidents t WHERE t.system_id = r.system_id AND t.category = 'grid_fault'
                AND t.created_at <= r.measured_on AND r.measured_on < t.resolved_at) AS excused
    FROM readings r
),
months AS (
    SELECT system_id, year, month, count(*) FILTER (excused) AS excused_readings,
        count(*) FILTER (up) / nullif(count(*) FILTER (NOT excused), 0) AS adjusted_uptime_pct
    FROM judged GROUP BY ALL
)
SELECT s.system_id, s.year, s.month, s.uptime_pct, s.uptime_status, excused_readings, adjusted_uptime_pct,
    CASE WHEN adjusted_uptime_pct < uptime_sla_pct THEN 'BREACH' WHEN adjusted_uptime_pct < uptime_sla_pct + 0.02 THEN 'AT_RISK'
        ELSE 'COMPLIANT' END AS adjusted_status
FROM (@compliance_summary@) s JOIN months USING (system_id, year, month) JOIN contracts USING (system_id)
