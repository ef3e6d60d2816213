WITH report AS (@compliance_report@)
SELECT system_id, system_name, avg(fleet_risk_score)::DOUBLE AS avg_score
FROM report WHERE system_name IS NOT NULL
GROUP BY 1, 2 ORDER BY avg_score, system_id LIMIT 5
