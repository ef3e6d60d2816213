SELECT CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month, severity, category,
    CAST(count(*) AS BIGINT) AS tickets, CAST(count(*) FILTER (WHERE status = 'open') AS BIGINT) AS open_tickets
FROM incidents GROUP BY ALL
