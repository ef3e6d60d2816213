SELECT ticket_id, system_id, created_at, responded_at, resolved_at, severity, category, status,
    (epoch_us(responded_at) - epoch_us(created_at)) / 3.6e9 AS response_hrs,
    (epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9 AS resolution_hrs,
    CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month
FROM incidents
