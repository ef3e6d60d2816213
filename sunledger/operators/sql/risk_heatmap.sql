WITH report AS (@compliance_report@)
SELECT system_name, printf('%04d-%02d', year, month) AS period_label, avg(fleet_risk_score)::DOUBLE AS avg_score
FROM report WHERE system_name IS NOT NULL GROUP BY 1, 2
