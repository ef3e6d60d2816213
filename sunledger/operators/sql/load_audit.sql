SELECT 'systems' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM sites
UNION ALL SELECT 'contracts', count(*) FROM contracts
UNION ALL SELECT 'incidents', count(*) FROM incidents
UNION ALL SELECT 'performance', count(*) FROM readings
