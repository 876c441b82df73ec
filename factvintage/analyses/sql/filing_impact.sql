SELECT
    cik, accession_number,
    min(filed_date) AS filed_date,
    bool_or(ends_with(form, '/A')) AS is_amendment,
    count(*) - count(previous_report_value) AS new_facts,
    count_if(NOT starts_version)::BIGINT AS confirmations,
    count_if(restates)::BIGINT AS restatements,
    count(DISTINCT if(restates, metric, NULL)) AS metrics_restated,
    min(if(restates, period_end, NULL)) AS oldest_restated_period
FROM (SELECT *, starts_version AND version_number > 1 AS restates FROM @daily_reports)
GROUP BY cik, accession_number
