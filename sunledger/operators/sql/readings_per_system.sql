SELECT system_id, CAST(count(*) AS BIGINT) AS readings FROM readings GROUP BY 1
