SELECT DISTINCT system_id FROM incidents ORDER BY system_id
