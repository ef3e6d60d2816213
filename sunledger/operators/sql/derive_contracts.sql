SELECT 'CONTRACT-' || CAST(system_id AS VARCHAR) AS contract_id, system_id,
    TIMESTAMP '2015-01-01 00:00:00' AS effective_date, TIMESTAMP '2025-12-31 00:00:00' AS expiry_date,
    0.97::DOUBLE AS uptime_sla_pct, dc_capacity_kw * 80 AS min_monthly_kwh,
    CAST(CASE WHEN dc_capacity_kw > 50 THEN 4 ELSE 8 END AS BIGINT) AS response_time_hrs,
    CAST(CASE WHEN dc_capacity_kw > 50 THEN 24 ELSE 48 END AS BIGINT) AS resolution_time_hrs
FROM sites
