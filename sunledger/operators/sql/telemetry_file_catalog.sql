WITH f AS (
    SELECT file_path, count(*) FILTER (WHERE line_no > 1) AS data_lines,
        regexp_extract(file_path, 'system_id=([^/\\]*)', 1) AS sid_text,
        regexp_extract(file_path, 'year=([^/\\]*)', 1) AS year_text
    FROM telemetry_lines GROUP BY file_path
),
k AS (
    SELECT *,
        CASE WHEN file_path LIKE '%system_id=%' AND regexp_matches(sid_text, '^[+-]?[0-9]+$') THEN TRY_CAST(sid_text AS BIGINT) END AS system_id,
        CASE WHEN file_path LIKE '%year=%' AND regexp_matches(year_text, '^[+-]?[0-9]+$') THEN TRY_CAST(year_text AS INTEGER) END AS year
    FROM f
)
SELECT system_id, CAST(count(DISTINCT file_path) AS BIGINT) AS files, CAST(sum(data_lines) AS BIGINT) AS data_lines,
    min(year) AS min_year, max(year) AS max_year, min(file_path) AS first_file
FROM k WHERE system_id IS NOT NULL GROUP BY system_id
