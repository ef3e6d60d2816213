WITH report AS (SELECT make_date(year, month, 1) AS period, * FROM (@compliance_report@)),
a AS (SELECT max(period) AS at FROM report),
expiring AS (
    SELECT c.system_id, c.contract_id, c.expiry_date, a.at FROM contracts c, a
    WHERE c.expiry_date >= CAST(a.at AS TIMESTAMP) AND c.expiry_date < CAST(a.at + INTERVAL 12 MONTH AS TIMESTAMP)
),
recent AS (
    SELECT r.system_id, count(*) AS recent_months,
        avg(CASE WHEN r.overall_status = 'COMPLIANT' THEN 1.0 ELSE 0.0 END)::DOUBLE AS compliant_share,
        count(*) FILTER (WHERE r.overall_status = 'BREACH') AS breaches,
        avg(r.fleet_risk_score)::DOUBLE AS mean_score
    FROM report r, a
    WHERE r.period >= date_trunc('month', a.at) - INTERVAL 11 MONTH AND r.period <= a.at
    GROUP BY r.system_id
)
SELECT e.system_id, e.contract_id, e.expiry_date,
    CAST(date_diff('day', e.at, CAST(e.expiry_date AS DATE)) AS INTEGER) AS days_to_expiry,
    CAST(coalesce(r.recent_months, 0) AS BIGINT) AS recent_months, r.compliant_share,
    CAST(coalesce(r.breaches, 0) AS BIGINT) AS breaches, r.mean_score
FROM expiring e LEFT JOIN recent r ON e.system_id = r.system_id
