SELECT
    file_path,
    header,
    CAST(len(raw) AS INTEGER) AS raw_fields,
    names,
    list_filter(generate_series(1, len(names)),
        lambda p: list_position(list_transform(names, lambda y: lower(y)), lower(names[p])) = p) AS kept
FROM (
    SELECT file_path, line AS header, string_split(line, ',') AS raw,
        list_transform(string_split(line, ','), lambda n: regexp_replace(n, '__[0-9]+$', '')) AS names
    FROM telemetry_lines WHERE line_no = 1
)
