SELECT CAST(year(measured_on) AS INTEGER) AS year, CAST(month(measured_on) AS INTEGER) AS month,
    CAST(count(DISTINCT system_id) AS BIGINT) AS systems, CAST(count(*) AS BIGINT) AS readings,
    sum(ac_power / 4.0) AS energy_kwh,
    count(*) FILTER (WHERE status = 'online') / count(*)::DOUBLE AS fleet_uptime
FROM readings GROUP BY 1, 2
