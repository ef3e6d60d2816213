SELECT CAST(year(measured_on) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS readings,
    CAST(count(DISTINCT system_id) AS BIGINT) AS active_systems
FROM readings GROUP BY 1
