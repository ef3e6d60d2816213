WITH report AS (@compliance_report@),
rm AS (SELECT DISTINCT system_id, CAST(year(measured_on) AS INTEGER) AS year, CAST(month(measured_on) AS INTEGER) AS month FROM readings),
k AS (SELECT ticket_id, system_id, created_at, CAST(year(created_at) AS INTEGER) AS year, CAST(month(created_at) AS INTEGER) AS month FROM incidents)
SELECT k.ticket_id, k.system_id, k.created_at,
    CASE WHEN k.system_id NOT IN (SELECT system_id FROM contracts WHERE system_id IS NOT NULL) THEN 'no_contract'
         WHEN k.system_id NOT IN (SELECT system_id FROM sites WHERE system_id IS NOT NULL) THEN 'no_registry'
         WHEN NOT EXISTS (SELECT 1 FROM rm WHERE rm.system_id = k.system_id AND rm.year = k.year AND rm.month = k.month) THEN 'no_readings'
         ELSE 'other' END AS reason
FROM k
WHERE NOT EXISTS (SELECT 1 FROM report r WHERE r.system_id = k.system_id AND r.year = k.year AND r.month = k.month)
