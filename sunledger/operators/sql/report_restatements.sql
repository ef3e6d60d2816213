WITH new_months AS (
    SELECT * FROM (@_refreshed_report@)
),
changes AS (
    SELECT coalesce(o.system_id, n.system_id) AS system_id, coalesce(o.year, n.year) AS year,
        coalesce(o.month, n.month) AS month,
        CASE WHEN n.system_id IS NULL THEN 'removed' WHEN o.system_id IS NULL THEN 'added'
            WHEN (o.uptime_status, o.energy_status, o.fleet_risk_score)
                <> (n.uptime_status, n.energy_status, n.fleet_risk_score) THEN 'changed' END AS change,
        o.overall_status AS old_status, n.overall_status AS new_status,
        o.fleet_risk_score AS old_score, n.fleet_risk_score AS new_score
    FROM (@compliance_report@) o
    FULL JOIN new_months n ON (o.system_id, o.year, o.month) = (n.system_id, n.year, n.month)
)
SELECT * FROM changes WHERE change IS NOT NULL
