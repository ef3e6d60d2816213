WITH o AS (SELECT system_id, measured_on FROM readings WHERE status IS DISTINCT FROM 'online'),
l AS (SELECT *, lag(measured_on) OVER (PARTITION BY system_id ORDER BY measured_on) AS prev FROM o),
f AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(measured_on) - epoch_us(prev) > 3600000000 THEN 1 ELSE 0 END AS s FROM l),
g AS (SELECT *, sum(s) OVER (PARTITION BY system_id ORDER BY measured_on ROWS UNBOUNDED PRECEDING) AS sid FROM f)
SELECT system_id, min(measured_on) AS session_start, max(measured_on) AS session_end, CAST(count(*) AS BIGINT) AS readings
FROM g GROUP BY system_id, sid
