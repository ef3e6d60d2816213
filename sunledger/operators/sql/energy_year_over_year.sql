WITH mp AS (@monthly_performance@)
SELECT a.system_id, a.year, a.month, a.total_ac_energy_kwh AS energy_kwh, b.total_ac_energy_kwh AS prev_year_energy_kwh,
    CASE WHEN b.total_ac_energy_kwh IS NULL OR b.total_ac_energy_kwh = 0 THEN NULL
         ELSE a.total_ac_energy_kwh / b.total_ac_energy_kwh END AS yoy_ratio
FROM mp a LEFT JOIN mp b ON a.system_id = b.system_id AND b.year = a.year - 1 AND a.month = b.month
