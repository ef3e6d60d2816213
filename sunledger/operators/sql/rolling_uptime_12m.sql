WITH mp AS (SELECT *, year * 12 + month AS mi FROM (@monthly_performance@))
SELECT system_id, year, month,
    CAST(count(*) OVER w AS INTEGER) AS months_in_window,
    sum(online_intervals) OVER w / sum(total_intervals) OVER w AS rolling_uptime,
    sum(total_ac_energy_kwh) OVER w AS rolling_energy_kwh
FROM mp WINDOW w AS (PARTITION BY system_id ORDER BY mi RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
