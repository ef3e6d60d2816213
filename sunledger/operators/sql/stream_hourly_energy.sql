SELECT system_id, date_trunc('hour', measured_on) AS window_start, sum(ac_power / 4.0) AS energy_kwh,
    CAST(count(*) AS BIGINT) AS readings, CAST(count(*) FILTER (WHERE status = 'online') AS BIGINT) AS online
FROM readings GROUP BY 1, 2
