WITH h AS (
    SELECT *,
        coalesce(list_filter(kept, lambda p: lower(names[p]) = 'measured_on')[1], 0) AS pos_m,
        coalesce(list_filter(kept, lambda p: lower(names[p]) = 'system_id')[1], 0) AS pos_s,
        coalesce(list_filter(kept, lambda p: lower(names[p]) = 'ac_power')[1], 0) AS pos_p,
        coalesce(list_filter(kept, lambda p: lower(names[p]) = 'poa_irradiance')[1], 0) AS pos_i,
        coalesce(list_filter(kept, lambda p: lower(names[p]) = 'inverter_error_code')[1], 0) AS pos_c
    FROM (@_telemetry_headers@)
),
d AS (
    SELECT l.file_path, l.line_no, string_split(l.line, ',') AS f, h.*
    FROM telemetry_lines l JOIN h ON l.file_path = h.file_path
    WHERE l.line_no > 1
),
v AS (
    SELECT file_path, line_no, raw_fields, len(f) AS n, pos_c,
        CASE WHEN pos_m > 0 AND regexp_matches(f[pos_m], '^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$')
             THEN try_strptime(replace(f[pos_m], 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS measured_on,
        CASE WHEN pos_s > 0 THEN f[pos_s]
             WHEN file_path LIKE '%system_id=%' THEN regexp_extract(file_path, 'system_id=([^/\\]*)', 1) END AS sid_text,
        CASE WHEN pos_p > 0 THEN trim(f[pos_p]) END AS p_text,
        CASE WHEN pos_i > 0 THEN trim(f[pos_i]) END AS i_text,
        CASE WHEN pos_c > 0 THEN trim(f[pos_c]) END AS c_text
    FROM d
),
t AS (
    SELECT file_path, line_no, raw_fields, n, pos_c, CAST(measured_on AS TIMESTAMP) AS measured_on,
        CASE WHEN regexp_matches(sid_text, '^[+-]?[0-9]+$') THEN TRY_CAST(sid_text AS BIGINT) END AS system_id,
        CASE WHEN regexp_matches(p_text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(p_text AS DOUBLE) END AS ac_power,
        CASE WHEN regexp_matches(i_text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(i_text AS DOUBLE) END AS poa_irradiance,
        CASE WHEN regexp_matches(c_text, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(c_text AS DOUBLE) END AS inverter_error_code
    FROM v
)
SELECT file_path, line_no,
    CASE WHEN n <> raw_fields THEN 'field_count'
         WHEN measured_on IS NULL THEN 'bad_timestamp'
         WHEN system_id IS NULL THEN 'bad_system_id' END AS reason,
    system_id, measured_on, ac_power, poa_irradiance, inverter_error_code,
    CASE WHEN pos_c = 0 OR inverter_error_code = 0 THEN 'online' ELSE 'offline' END AS status
FROM t
