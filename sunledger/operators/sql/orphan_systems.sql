WITH r AS (SELECT system_id, count(*) AS n FROM readings GROUP BY 1),
s AS (SELECT DISTINCT system_id FROM sites WHERE system_id IS NOT NULL),
c AS (SELECT DISTINCT system_id FROM contracts WHERE system_id IS NOT NULL),
i AS (SELECT system_id, count(*) AS n FROM incidents GROUP BY 1),
a AS (SELECT system_id FROM r UNION SELECT system_id FROM s UNION SELECT system_id FROM c UNION SELECT system_id FROM i)
SELECT a.system_id,
    r.system_id IS NOT NULL AS in_readings, s.system_id IS NOT NULL AS in_sites,
    c.system_id IS NOT NULL AS in_contracts, i.system_id IS NOT NULL AS in_incidents,
    CAST(coalesce(r.n, 0) AS BIGINT) AS readings, CAST(coalesce(i.n, 0) AS BIGINT) AS tickets
FROM a LEFT JOIN r USING (system_id) LEFT JOIN s USING (system_id) LEFT JOIN c USING (system_id) LEFT JOIN i USING (system_id)
WHERE NOT (r.system_id IS NOT NULL AND s.system_id IS NOT NULL AND c.system_id IS NOT NULL)
