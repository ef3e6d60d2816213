WITH times AS (SELECT DISTINCT system_id, measured_on FROM readings),
spells AS (SELECT system_id, measured_on AS silent_from, lead(measured_on) OVER (PARTITION BY system_id ORDER BY measured_on) AS resumed_at FROM times)
SELECT * FROM spells
WHERE coalesce(resumed_at, (SELECT max(measured_on) FROM readings)) - silent_from > INTERVAL 24 HOUR
