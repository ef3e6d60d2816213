SELECT 1::INTEGER AS version, system_id, year, month, uptime_pct, energy_actual_kwh, overall_status, fleet_risk_score
FROM (@compliance_report@)
UNION ALL
SELECT 2::INTEGER, system_id, year, month, uptime_pct, energy_actual_kwh, overall_status, fleet_risk_score
FROM (@_refreshed_report@)
