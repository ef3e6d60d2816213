WITH readings AS (@_refreshed_readings@)
SELECT * FROM (@compliance_report@)
ORDER BY system_id, year, month
