SELECT i.severity, CAST(year(i.created_at) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS tickets,
    avg(CASE WHEN epoch_us(i.responded_at) - epoch_us(i.created_at) > c.response_time_hrs * 3600000000 THEN 1.0 ELSE 0.0 END)::DOUBLE AS response_breach_rate,
    avg(CASE WHEN epoch_us(i.resolved_at) - epoch_us(i.created_at) > c.resolution_time_hrs * 3600000000 THEN 1.0 ELSE 0.0 END)::DOUBLE AS resolution_breach_rate
FROM incidents i JOIN contracts c ON i.system_id = c.system_id GROUP BY 1, 2
