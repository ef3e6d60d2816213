WITH h AS (@_telemetry_headers@),
d AS (
    SELECT l.file_path, string_split(l.line, ',') AS f, h.names, h.kept, h.raw_fields
    FROM telemetry_lines l JOIN h ON l.file_path = h.file_path
    WHERE l.line_no > 1 AND len(string_split(l.line, ',')) = h.raw_fields
),
v AS (
    SELECT file_path, names[p] AS channel, f[p] AS value
    FROM (SELECT file_path, f, names, unnest(kept) AS p FROM d)
    WHERE lower(names[p]) NOT IN ('measured_on', 'system_id')
)
SELECT channel,
    CASE WHEN value = '' THEN 'empty'
         WHEN value IN ('NaN', 'NA', 'null') THEN 'token'
         WHEN regexp_matches(value, '^-?[0-9]+$') THEN 'integer'
         WHEN regexp_matches(value, '^-?[0-9]+\.[0-9]+$') THEN 'decimal'
         ELSE 'other' END AS category,
    CAST(count(*) AS BIGINT) AS "values", CAST(count(DISTINCT file_path) AS BIGINT) AS files
FROM v GROUP BY 1, 2
