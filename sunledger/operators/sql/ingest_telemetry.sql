SELECT system_id, measured_on, ac_power, poa_irradiance, inverter_error_code, status, file_path AS source_file
FROM (@_telemetry_judged@) WHERE reason IS NULL
