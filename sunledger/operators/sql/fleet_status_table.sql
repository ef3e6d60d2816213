WITH snap AS (@latest_snapshot@)
SELECT system_id, system_name, site_location, overall_status, fleet_risk_score
FROM snap ORDER BY fleet_risk_score, system_id
