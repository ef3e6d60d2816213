WITH report AS (@compliance_report@)
SELECT min(make_date(year, month, 1)) AS min_period, max(make_date(year, month, 1)) AS max_period FROM report
