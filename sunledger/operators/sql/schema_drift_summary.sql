WITH h AS (@_telemetry_headers@),
c AS (SELECT file_path, count(*) FILTER (WHERE line_no > 1) AS data_lines FROM telemetry_lines GROUP BY 1),
f AS (
    SELECT h.header, h.file_path, c.data_lines,
        array_to_string(list_transform(h.kept, lambda p: h.names[p]), ',') AS normalised,
        CASE WHEN regexp_matches(regexp_extract(h.file_path, 'system_id=([^/\\]*)', 1), '^[+-]?[0-9]+$')
             AND h.file_path LIKE '%system_id=%'
             THEN TRY_CAST(regexp_extract(h.file_path, 'system_id=([^/\\]*)', 1) AS BIGINT) END AS sid
    FROM h JOIN c ON h.file_path = c.file_path
)
SELECT header, CAST(count(DISTINCT file_path) AS BIGINT) AS files, CAST(count(DISTINCT sid) AS BIGINT) AS systems,
    CAST(sum(data_lines) AS BIGINT) AS data_lines, any_value(normalised) AS normalised
FROM f GROUP BY header
