WITH usable AS (
    SELECT *, month(measured_on) AS month, hour(measured_on) AS hour_of_day, measured_on::date AS date
    FROM readings WHERE status = 'online' AND ac_power IS NOT NULL AND poa_irradiance >= 50
),
norms AS (SELECT system_id, month, sum(ac_power) / sum(poa_irradiance) AS norm FROM usable GROUP BY ALL),
overall AS (SELECT system_id, month, hour_of_day, sum(ac_power) / sum(poa_irradiance) AS yield FROM usable GROUP BY ALL),
dated AS (SELECT system_id, month, hour_of_day, date, sum(ac_power) / sum(poa_irradiance) AS yield FROM usable GROUP BY ALL)
SELECT system_id, month, hour_of_day, any_value(CASE WHEN norm > 0 THEN o.yield / norm END) AS relative_yield, count(*) AS days,
    count(*) FILTER (norm > 0 AND d.yield < 0.8 * norm) AS low_days
FROM dated d JOIN overall o USING (system_id, month, hour_of_day) JOIN norms USING (system_id, month)
GROUP BY ALL
