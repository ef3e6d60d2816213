WITH t AS (SELECT system_id, count(*) AS n FROM readings GROUP BY 1)
SELECT r.system_id, r.inverter_error_code, CAST(count(*) AS BIGINT) AS readings,
    min(r.measured_on) AS first_seen, max(r.measured_on) AS last_seen, count(*) / any_value(t.n)::DOUBLE AS share
FROM readings r JOIN t ON r.system_id = t.system_id
WHERE r.inverter_error_code IS NOT NULL AND r.inverter_error_code <> 0
GROUP BY 1, 2
