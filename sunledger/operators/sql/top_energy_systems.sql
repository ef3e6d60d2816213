WITH mp AS (@monthly_performance@),
y AS (
    SELECT mp.year, mp.month, mp.system_id, mp.total_ac_energy_kwh AS energy_kwh,
        mp.total_ac_energy_kwh / s.dc_capacity_kw AS specific_yield
    FROM mp JOIN sites s ON mp.system_id = s.system_id
    WHERE s.dc_capacity_kw > 0 AND mp.total_ac_energy_kwh IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY specific_yield DESC, system_id) AS rank FROM y)
SELECT year, month, CAST(rank AS INTEGER) AS rank, system_id, energy_kwh, specific_yield FROM r WHERE rank <= 3
