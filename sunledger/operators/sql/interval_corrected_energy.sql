WITH points AS (
    SELECT system_id, year(measured_on) AS year, month(measured_on) AS month, measured_on, avg(ac_power) AS power
    FROM readings GROUP BY ALL
),
gaps AS (
    SELECT *, date_diff('microsecond', lag(measured_on) OVER (PARTITION BY system_id, year, month ORDER BY measured_on),
        measured_on) / 6e7 AS minutes
    FROM points
),
intervals AS (
    SELECT system_id, year, month, minutes FROM gaps WHERE minutes IS NOT NULL GROUP BY system_id, year, month, minutes
    QUALIFY row_number() OVER (PARTITION BY system_id, year, month ORDER BY count(*) DESC, minutes) = 1
),
energy AS (SELECT system_id, year, month, sum(power) AS power FROM points GROUP BY ALL)
SELECT s.system_id, s.year, s.month, i.minutes AS interval_minutes, s.energy_actual_kwh,
    e.power * i.minutes / 60 AS corrected_kwh, s.energy_status,
    CASE WHEN i.minutes IS NULL THEN NULL WHEN corrected_kwh < s.energy_expected_kwh THEN 'BREACH'
        WHEN corrected_kwh < 1.05 * s.energy_expected_kwh THEN 'AT_RISK' ELSE 'COMPLIANT' END AS corrected_status
FROM (@compliance_summary@) s JOIN energy e USING (system_id, year, month)
LEFT JOIN intervals i USING (system_id, year, month)
