SELECT 'latest_snapshot' AS dataset, count(*) AS rows, CAST(sum(fleet_risk_score) AS DOUBLE) AS control_total
FROM (@latest_snapshot@)
UNION ALL SELECT 'compliance_trends', count(*) * 3, sum(overall + uptime + energy) FROM (
    SELECT 100 * avg((overall_status = 'COMPLIANT')::INT) AS overall, 100 * avg((uptime_status = 'COMPLIANT')::INT) AS uptime,
        100 * avg((energy_status = 'COMPLIANT')::INT) AS energy
    FROM (@compliance_report@) GROUP BY year, month)
UNION ALL SELECT 'site_series', count(*), sum(energy_actual_kwh) FROM (@compliance_report@)
UNION ALL SELECT 'incident_board', count(*), sum(response_hrs) FROM (@incident_durations@)
UNION ALL SELECT 'risk_heatmap', count(*), sum(avg_score) FROM (@risk_heatmap@)
