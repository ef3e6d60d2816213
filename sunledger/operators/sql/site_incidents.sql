WITH pick AS (SELECT system_id FROM incidents GROUP BY 1 ORDER BY count(*) DESC, system_id LIMIT 1)
SELECT ticket_id, created_at, severity, category, status,
    (epoch_us(responded_at) - epoch_us(created_at)) / 3.6e9 AS response_hrs,
    (epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9 AS resolution_hrs
FROM incidents WHERE system_id = (SELECT system_id FROM pick) ORDER BY created_at DESC, ticket_id
