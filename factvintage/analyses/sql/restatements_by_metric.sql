SELECT
    metric,
    count(nullif(previous_value, value)) AS changed_values,
    count(DISTINCT if(value <> previous_value, ticker, NULL)) AS companies_affected
FROM @report_sequence
GROUP BY metric
