WITH report AS (@compliance_report@),
domain AS (SELECT * FROM (VALUES ('COMPLIANT', 1), ('AT_RISK', 2), ('BREACH', 3)) t(status, rank)),
counts AS (SELECT overall_status AS status, count(*) AS n FROM report GROUP BY 1)
SELECT d.status, coalesce(round_even(100.0 * counts.n / (SELECT count(*) FROM report), 1), 0.0)::DOUBLE AS pct
FROM domain d LEFT JOIN counts ON d.status = counts.status
ORDER BY d.rank
