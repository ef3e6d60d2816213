WITH report AS (@compliance_report@),
j AS (
    SELECT r.system_id, r.year, r.month, r.overall_status, c.effective_date, c.expiry_date,
        make_timestamp(r.year, r.month, 1, 0, 0, 0) AS start_ts,
        make_timestamp(r.year, r.month, 1, 0, 0, 0) + INTERVAL 1 MONTH AS next_ts
    FROM report r JOIN contracts c ON r.system_id = c.system_id
)
SELECT system_id, year, month,
    CASE WHEN next_ts <= effective_date THEN 'before' ELSE 'after' END AS side,
    effective_date, expiry_date, overall_status
FROM j WHERE next_ts <= effective_date OR start_ts > expiry_date
