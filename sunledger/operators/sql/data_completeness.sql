SELECT system_id, CAST(year(measured_on) AS INTEGER) AS year, CAST(month(measured_on) AS INTEGER) AS month,
    CAST(day(last_day(min(measured_on))) AS INTEGER) AS days_in_month,
    CAST(count(DISTINCT CAST(measured_on AS DATE)) AS INTEGER) AS days_with_readings,
    CAST(day(last_day(min(measured_on))) - count(DISTINCT CAST(measured_on AS DATE)) AS INTEGER) AS missing_days,
    min(measured_on) AS first_reading, max(measured_on) AS last_reading,
    CAST(count(DISTINCT measured_on) AS BIGINT) AS distinct_timestamps
FROM readings GROUP BY 1, 2, 3
