SELECT
    day::DATE AS date_day,
    strftime(day, '%Y')::INTEGER AS calendar_year,
    (strftime(day, '%m')::INTEGER + 2) // 3 AS calendar_quarter,
    strftime(day, '%m')::INTEGER AS calendar_month,
    dayofmonth(day::DATE + 1) = 1 AS is_month_end,
    count(if(version_number = 1, 1, NULL)) AS new_facts,
    count(previous_version_value) AS restatements,
    count(DISTINCT cik) AS companies
FROM generate_series(DATE '2009-01-01', @calendar_end, INTERVAL 1 DAY) t(day)
LEFT JOIN @fact_versions ON first_filed_date = day::DATE - 1
GROUP BY day
