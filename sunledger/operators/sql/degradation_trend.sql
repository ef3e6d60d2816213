WITH mp AS (@monthly_performance@),
y AS (
    SELECT mp.system_id, mp.total_ac_energy_kwh / s.dc_capacity_kw AS yld, (mp.year * 12 + mp.month)::DOUBLE AS t
    FROM mp JOIN sites s ON mp.system_id = s.system_id
    WHERE s.dc_capacity_kw > 0 AND mp.total_ac_energy_kwh IS NOT NULL
),
g AS (SELECT system_id, CAST(count(*) AS BIGINT) AS months, avg(yld) AS mean_yield, regr_slope(yld, t) AS slope_per_month FROM y GROUP BY 1)
SELECT system_id, months, mean_yield, slope_per_month,
    CASE WHEN mean_yield = 0 THEN NULL ELSE 1200.0 * slope_per_month / mean_yield END AS annual_change_pct
FROM g WHERE months >= 12
