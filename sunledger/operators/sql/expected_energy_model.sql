WITH mp AS (@monthly_performance@),
t AS (
    SELECT mp.system_id, mp.year, mp.month, mp.total_ac_energy_kwh AS energy_kwh,
        s.dc_capacity_kw * mp.avg_irradiance * mp.total_intervals / 4000.0 AS x
    FROM mp JOIN sites s ON mp.system_id = s.system_id
    WHERE s.dc_capacity_kw > 0 AND mp.total_ac_energy_kwh IS NOT NULL AND mp.avg_irradiance IS NOT NULL
),
b AS (SELECT sum(x * energy_kwh) / sum(x * x) AS beta FROM t)
SELECT t.system_id, t.year, t.month, t.energy_kwh, b.beta * t.x AS expected_kwh,
    CASE WHEN b.beta * t.x = 0 THEN NULL ELSE t.energy_kwh / (b.beta * t.x) END AS ratio, b.beta
FROM t, b
