WITH report AS (SELECT make_date(year, month, 1) AS period, * FROM (@compliance_report@)),
kept AS (SELECT * FROM report WHERE period BETWEEN DATE '2019-01-15' AND DATE '2024-06-30'),
wide AS (
    SELECT period,
        100.0 * avg(CASE WHEN overall_status = 'COMPLIANT' THEN 1.0 ELSE 0.0 END)::DOUBLE AS overall,
        100.0 * avg(CASE WHEN uptime_status = 'COMPLIANT' THEN 1.0 ELSE 0.0 END)::DOUBLE AS uptime,
        100.0 * avg(CASE WHEN energy_status = 'COMPLIANT' THEN 1.0 ELSE 0.0 END)::DOUBLE AS energy
    FROM kept GROUP BY period
)
SELECT period, 'Overall' AS metric, overall AS compliance_rate FROM wide
UNION ALL SELECT period, 'Uptime', uptime FROM wide
UNION ALL SELECT period, 'Energy', energy FROM wide
