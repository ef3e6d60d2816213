WITH late AS (
    SELECT system_id, created_at, status,
        coalesce(responded_at > created_at + to_hours(response_time_hrs), false) AS response,
        coalesce(resolved_at > created_at + to_hours(resolution_time_hrs), false) AS resolution
    FROM contracts JOIN incidents USING (system_id)
)
SELECT system_id, year(created_at) AS year, month(created_at) AS month,
    count(*) AS total_incidents, count_if(status = 'open') AS open_incidents,
    avg(response::int) AS response_breach_rate, avg(resolution::int) AS resolution_breach_rate
FROM late
GROUP BY ALL
