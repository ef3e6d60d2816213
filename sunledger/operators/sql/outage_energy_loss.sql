WITH points AS (
    SELECT system_id, measured_on, avg(ac_power) AS power, avg(poa_irradiance) AS irradiance,
        bool_and(coalesce(status = 'online', false)) AS up
    FROM readings GROUP BY ALL
),
yields AS (
    SELECT system_id, sum(power) / sum(irradiance) AS per_irradiance
    FROM points WHERE up AND power IS NOT NULL AND irradiance > 0 GROUP BY ALL
),
estimates AS (
    SELECT e.system_id, e.episode_start, e.episode_end,
        any_value(y.per_irradiance) * sum(greatest(p.irradiance, 0)) FILTER (p.irradiance IS NOT NULL) / 4 AS expected_kwh,
        sum(coalesce(p.power, 0)) FILTER (p.irradiance IS NOT NULL) / 4 AS actual_kwh
    FROM (@outage_episodes@) e
    JOIN points p ON p.system_id = e.system_id AND p.measured_on BETWEEN e.episode_start AND e.episode_end
    LEFT JOIN yields y ON y.system_id = e.system_id
    GROUP BY ALL
)
SELECT *, CASE WHEN expected_kwh - actual_kwh < 0 THEN 0 ELSE expected_kwh - actual_kwh END AS lost_kwh FROM estimates
