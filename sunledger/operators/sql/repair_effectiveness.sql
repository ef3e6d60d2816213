WITH tickets AS (SELECT DISTINCT ticket_id, system_id, category, created_at, resolved_at FROM incidents),
sunny AS (SELECT * FROM readings WHERE ac_power IS NOT NULL AND poa_irradiance > 0),
yields AS (
    SELECT ticket_id,
        sum(ac_power) FILTER (measured_on >= created_at - INTERVAL 7 DAY AND measured_on < created_at)
            / sum(poa_irradiance) FILTER (measured_on >= created_at - INTERVAL 7 DAY AND measured_on < created_at) AS yield_before,
        sum(ac_power) FILTER (measured_on >= resolved_at AND measured_on < resolved_at + INTERVAL 7 DAY)
            / sum(poa_irradiance) FILTER (measured_on >= resolved_at AND measured_on < resolved_at + INTERVAL 7 DAY) AS yield_after
    FROM tickets t JOIN sunny r ON r.system_id = t.system_id AND measured_on >= least(created_at - INTERVAL 7 DAY, resolved_at)
        AND measured_on < greatest(created_at, resolved_at + INTERVAL 7 DAY)
    GROUP BY ticket_id
),
repeats AS (
    SELECT t.ticket_id, count(*) AS n FROM tickets t JOIN tickets o ON o.system_id = t.system_id AND o.category = t.category
        AND o.ticket_id <> t.ticket_id AND o.created_at >= t.resolved_at AND o.created_at < t.resolved_at + INTERVAL 7 DAY
    GROUP BY ALL
)
SELECT t.ticket_id, t.system_id, t.category, yield_before, yield_after,
    CASE WHEN yield_before > 0 THEN yield_after / yield_before END AS recovery, coalesce(n, 0) AS repeat_tickets
FROM tickets t LEFT JOIN yields y ON y.ticket_id = t.ticket_id LEFT JOIN repeats r ON r.ticket_id = t.ticket_id
WHERE t.resolved_at IS NOT NULL
