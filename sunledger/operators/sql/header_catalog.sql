WITH h AS (@_telemetry_headers@),
c AS (SELECT file_path, count(*) FILTER (WHERE line_no > 1) AS data_lines FROM telemetry_lines GROUP BY 1)
SELECT h.file_path, h.raw_fields,
    list_transform(h.kept, lambda p: h.names[p]) AS columns,
    list_contains(list_transform(h.kept, lambda p: h.names[p]), 'inverter_error_code') AS has_error_code,
    list_contains(list_transform(h.kept, lambda p: h.names[p]), 'system_id') AS has_system_id,
    CAST(c.data_lines AS BIGINT) AS data_lines
FROM h JOIN c ON h.file_path = c.file_path
