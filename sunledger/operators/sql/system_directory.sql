WITH report AS (@compliance_report@)
SELECT DISTINCT system_id, system_name FROM report
ORDER BY system_name COLLATE "C" NULLS LAST, system_id
