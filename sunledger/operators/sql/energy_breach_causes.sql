WITH points AS (
    SELECT system_id, measured_on, year(measured_on) AS year, month(measured_on) AS month, avg(ac_power) AS power,
        avg(poa_irradiance) AS sun, bool_and(coalesce(status = 'online', false)) AS up
    FROM readings GROUP BY ALL
),
yields AS (
    SELECT system_id, sum(power) / sum(sun) AS per_sun FROM points WHERE up AND power IS NOT NULL AND sun > 0 GROUP BY ALL
),
losses AS (
    SELECT p.system_id, year, month, count(DISTINCT measured_on::date) AS dates,
        sum(per_sun * sun - coalesce(power, 0)) FILTER (sun > 0 AND NOT up) AS outage,
        sum(per_sun * sun - power) FILTER (sun > 0 AND up) AS weak
    FROM points p LEFT JOIN yields USING (system_id) GROUP BY ALL
),
amounts AS (
    SELECT e.system_id, e.year, e.month, c.min_monthly_kwh - corrected_kwh AS shortfall_kwh,
        round(greatest(coalesce(outage, 0) * interval_minutes / 60, 0), 3) AS outage_kwh,
        round(greatest(coalesce(weak, 0) * interval_minutes / 60, 0), 3) AS underperformance_kwh,
        round(greatest(corrected_kwh / dates * (day(last_day(make_date(e.year, e.month, 1))) - dates), 0), 3) AS missing_kwh
    FROM (@interval_corrected_energy@) e JOIN losses USING (system_id, year, month) JOIN contracts c USING (system_id)
    WHERE corrected_status = 'BREACH'
)
SELECT *, CASE WHEN outage_kwh + underperformance_kwh + missing_kwh < shortfall_kwh THEN 'low_irradiance'
    WHEN outage_kwh >= underperformance_kwh AND outage_kwh >= missing_kwh THEN 'outage'
    WHEN underperformance_kwh >= missing_kwh THEN 'underperformance' ELSE 'missing_data' END AS cause
FROM amounts
