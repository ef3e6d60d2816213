WITH b AS (
    SELECT system_id, measured_on, ac_power, poa_irradiance, inverter_error_code, status
    FROM (@_telemetry_judged@) WHERE reason IS NULL
)
SELECT system_id, measured_on, ac_power, poa_irradiance, inverter_error_code, status FROM readings
WHERE system_id NOT IN (SELECT DISTINCT system_id FROM b)
UNION ALL
SELECT * FROM b
