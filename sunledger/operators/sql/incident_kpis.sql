SELECT CAST(count(*) AS BIGINT) AS total_incidents,
    CAST(count(*) FILTER (WHERE status = 'open') AS BIGINT) AS open_incidents,
    avg((epoch_us(responded_at) - epoch_us(created_at)) / 3.6e9) AS avg_response_hrs,
    avg((epoch_us(resolved_at) - epoch_us(created_at)) / 3.6e9) AS avg_resolution_hrs
FROM incidents WHERE severity IN ('P1', 'P2')
