SELECT system_id, measured_on, ac_power, poa_irradiance, inverter_error_code, status, ambient_temp FROM readings
