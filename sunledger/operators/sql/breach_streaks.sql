WITH report AS (@compliance_report@),
b AS (
    SELECT system_id, fleet_risk_score, year * 12 + month AS mi,
        year * 12 + month - row_number() OVER (PARTITION BY system_id ORDER BY year, month) AS run
    FROM report WHERE overall_status = 'BREACH'
),
g AS (SELECT system_id, run, min(mi) AS f, max(mi) AS l, count(*) AS months, avg(fleet_risk_score)::DOUBLE AS avg_score FROM b GROUP BY 1, 2)
SELECT system_id, make_date(CAST((f - 1) // 12 AS INTEGER), CAST((f - 1) % 12 + 1 AS INTEGER), 1) AS first_period,
    make_date(CAST((l - 1) // 12 AS INTEGER), CAST((l - 1) % 12 + 1 AS INTEGER), 1) AS last_period,
    CAST(months AS INTEGER) AS months, avg_score
FROM g WHERE months >= 3
