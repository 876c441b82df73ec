SELECT
    count(*) AS total_reports,
    count(DISTINCT fact_key) AS first_reports,
    count(if(value = previous_value, 1, NULL)) AS unchanged_rereports,
    count(nullif(previous_value, value)) AS changed_values
FROM @report_sequence
