WITH snap AS (@latest_snapshot@),
domain AS (SELECT * FROM (VALUES ('COMPLIANT', 1), ('AT_RISK', 2), ('BREACH', 3)) t(status, rank)),
counts AS (SELECT overall_status AS status, count(*) AS n FROM snap GROUP BY 1)
SELECT d.status, CAST(d.rank AS INTEGER) AS rank, CAST(coalesce(counts.n, 0) AS BIGINT) AS systems
FROM domain d LEFT JOIN counts ON d.status = counts.status ORDER BY d.rank
