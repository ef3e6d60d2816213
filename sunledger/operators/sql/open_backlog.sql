WITH d AS (SELECT DISTINCT * FROM incidents),
p AS (
    SELECT *, epoch_us(TIMESTAMP '2024-01-01 00:00:00') - epoch_us(created_at) AS age FROM d
    WHERE created_at <= TIMESTAMP '2024-01-01 00:00:00'
      AND (resolved_at IS NULL OR resolved_at > TIMESTAMP '2024-01-01 00:00:00')
)
SELECT system_id,
    CASE WHEN age < 24 * 3600000000 THEN '<1d' WHEN age < 168 * 3600000000 THEN '1-7d'
         WHEN age < 720 * 3600000000 THEN '7-30d' ELSE '>30d' END AS age_band,
    CAST(count(*) AS BIGINT) AS tickets,
    CAST(count(*) FILTER (WHERE responded_at IS NULL OR responded_at > TIMESTAMP '2024-01-01 00:00:00') AS BIGINT) AS unresponded
FROM p GROUP BY 1, 2
