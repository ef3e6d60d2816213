WITH k AS (SELECT *, CAST(year(measured_on) AS INTEGER) AS year, CAST(month(measured_on) AS INTEGER) AS month FROM readings),
d AS (SELECT system_id, year, month, count(*) AS n FROM (SELECT DISTINCT * FROM k) GROUP BY 1, 2, 3),
t AS (SELECT system_id, year, month, count(*) AS rows, count(DISTINCT measured_on) AS dts FROM k GROUP BY 1, 2, 3)
SELECT t.system_id, t.year, t.month, CAST(t.rows AS BIGINT) AS rows, CAST(d.n AS BIGINT) AS distinct_rows,
    CAST(t.rows - d.n AS BIGINT) AS exact_duplicates, CAST(t.dts AS BIGINT) AS distinct_timestamps,
    CAST(t.rows - t.dts AS BIGINT) AS repeated_timestamps
FROM t JOIN d USING (system_id, year, month)
