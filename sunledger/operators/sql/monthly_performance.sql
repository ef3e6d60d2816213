SELECT system_id, year(measured_on) AS year, month(measured_on) AS month,
    sum(ac_power / 4) AS total_ac_energy_kwh, avg(poa_irradiance) AS avg_irradiance,
    count(*) AS total_intervals, count_if(status = 'online') AS online_intervals,
    count_if(status = 'online') / count(*) AS uptime_pct
FROM readings
GROUP BY ALL
