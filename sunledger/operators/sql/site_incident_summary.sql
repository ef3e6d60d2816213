SELECT i.system_id, CAST(count(*) AS BIGINT) AS tickets,
    CAST(count(*) FILTER (WHERE i.status = 'open') AS BIGINT) AS open_tickets,
    avg((epoch_us(i.responded_at) - epoch_us(i.created_at)) / 3.6e9) AS avg_response_hrs,
    avg((epoch_us(i.resolved_at) - epoch_us(i.created_at)) / 3.6e9) AS avg_resolution_hrs,
    avg(CASE WHEN c.system_id IS NULL THEN NULL
             WHEN epoch_us(i.responded_at) - epoch_us(i.created_at) > c.response_time_hrs * 3600000000 THEN 1.0 ELSE 0.0 END)::DOUBLE AS response_breach_rate,
    avg(CASE WHEN c.system_id IS NULL THEN NULL
             WHEN epoch_us(i.resolved_at) - epoch_us(i.created_at) > c.resolution_time_hrs * 3600000000 THEN 1.0 ELSE 0.0 END)::DOUBLE AS resolution_breach_rate
FROM incidents i LEFT JOIN contracts c ON i.system_id = c.system_id
GROUP BY i.system_id
