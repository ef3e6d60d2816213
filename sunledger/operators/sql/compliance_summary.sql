-- A grade counts the limits missed: 0 is compliant, 1 at risk, 2 a breach.
WITH graded AS (
    SELECT m.*, c.min_monthly_kwh,
        coalesce((uptime_pct < uptime_sla_pct)::int, 0) + coalesce((uptime_pct < uptime_sla_pct + 0.02)::int, 0) AS uptime,
        coalesce((total_ac_energy_kwh < min_monthly_kwh)::int, 0)
            + coalesce((total_ac_energy_kwh < 1.05 * min_monthly_kwh)::int, 0) AS energy,
        ['COMPLIANT', 'AT_RISK', 'BREACH'] AS labels
    FROM (@monthly_performance@) m JOIN contracts c USING (system_id)
)
SELECT system_id, year, month, uptime_pct, labels[uptime + 1] AS uptime_status,
    total_ac_energy_kwh AS energy_actual_kwh, min_monthly_kwh AS energy_expected_kwh, labels[energy + 1] AS energy_status,
    labels[greatest(uptime, energy) + 1] AS overall_status
FROM graded
