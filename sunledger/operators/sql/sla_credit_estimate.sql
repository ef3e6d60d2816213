WITH missed AS (
    SELECT t.system_id, year(created_at) AS year, month(created_at) AS month,
        count(*) FILTER (responded_at - created_at > to_hours(c.response_time_hrs))
            + count(*) FILTER (resolved_at - created_at > to_hours(c.resolution_time_hrs)) AS n
    FROM (SELECT DISTINCT * FROM incidents) t JOIN contracts c ON c.system_id = t.system_id
    GROUP BY ALL
),
months AS (
    SELECT r.system_id, r.year, r.month, r.uptime_status, r.energy_status, coalesce(m.n, 0) AS ticket_breaches,
        CASE WHEN r.uptime_status = 'BREACH' THEN coalesce(k.uptime_breach_pct, 0) ELSE 0 END
            + CASE WHEN r.energy_status = 'BREACH' THEN coalesce(k.energy_breach_pct, 0) ELSE 0 END
            + coalesce(m.n, 0) * coalesce(k.ticket_breach_pct, 0) AS credit_pct,
        k.monthly_fee
    FROM (@compliance_report@) r JOIN credit_terms k ON k.system_id = r.system_id
    LEFT JOIN missed m ON (m.system_id, m.year, m.month) = (r.system_id, r.year, r.month)
)
SELECT * EXCLUDE (monthly_fee), monthly_fee * credit_pct / 100 AS credit_amount FROM months
WHERE 'BREACH' IN (uptime_status, energy_status) OR ticket_breaches > 0
