WITH report AS (@compliance_report@)
SELECT DISTINCT system_id, system_name FROM report
WHERE system_name = (SELECT system_name FROM report ORDER BY system_id LIMIT 1)
