WITH ts AS (
    SELECT system_id, measured_on, max(CASE WHEN status = 'online' THEN 0 ELSE 1 END) AS off
    FROM readings GROUP BY 1, 2
),
n AS (
    SELECT *,
        row_number() OVER (PARTITION BY system_id ORDER BY measured_on) AS r_all,
        lead(measured_on) OVER (PARTITION BY system_id ORDER BY measured_on) AS next_ts
    FROM ts
),
o AS (
    SELECT *, r_all - row_number() OVER (PARTITION BY system_id ORDER BY measured_on) AS grp FROM n WHERE off = 1
)
SELECT system_id, min(measured_on) AS episode_start, max(measured_on) AS episode_end,
    CAST(count(*) AS BIGINT) AS timestamps,
    CASE WHEN count(next_ts) < count(*) THEN NULL ELSE max(next_ts) END AS next_online
FROM o GROUP BY system_id, grp
