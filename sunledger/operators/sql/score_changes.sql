WITH report AS (@compliance_report@),
l AS (
    SELECT system_id, year, month, fleet_risk_score, overall_status,
        lag(year) OVER w AS prev_year, lag(month) OVER w AS prev_month,
        lag(fleet_risk_score) OVER w AS prev_score, lag(overall_status) OVER w AS prev_status
    FROM report WINDOW w AS (PARTITION BY system_id ORDER BY year, month)
)
SELECT system_id, year, month, fleet_risk_score, prev_year, prev_month, prev_score,
    fleet_risk_score - prev_score AS delta,
    CASE WHEN prev_year IS NULL THEN false ELSE overall_status IS DISTINCT FROM prev_status END AS status_changed
FROM l
