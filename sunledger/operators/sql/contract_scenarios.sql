WITH counts AS (
    SELECT s.system_id, uptime_target, kwh_per_kw, count(*) AS months, count(*) FILTER (uptime_pct < uptime_target) AS uptime_breaches,
        count(*) FILTER (energy_actual_kwh < kwh_per_kw * dc_capacity_kw) AS energy_breaches,
        count(*) FILTER (uptime_pct < uptime_target OR energy_actual_kwh < kwh_per_kw * dc_capacity_kw) AS breach_months
    FROM (@compliance_summary@) s JOIN sites USING (system_id),
        (SELECT unnest([0.95, 0.96, 0.97, 0.98, 0.99]::DOUBLE[]) AS uptime_target), (SELECT unnest([60, 80, 100]::DOUBLE[]) AS kwh_per_kw)
    GROUP BY ALL
)
SELECT c.*, monthly_fee * (coalesce(uptime_breach_pct, 0) * uptime_breaches + coalesce(energy_breach_pct, 0) * energy_breaches) / 100
    AS credit_total
FROM counts c LEFT JOIN credit_terms k ON k.system_id = c.system_id
