SELECT * FROM (@monthly_performance@)
