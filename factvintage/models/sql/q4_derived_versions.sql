SELECT
    md5(long_version_id || '|' || short_version_id) AS version_id,
    md5(concat(cik, '|', metric, '|', period_start, '|', period_end, '|q4')) AS fact_key,
    (count(*) OVER (PARTITION BY cik, metric, period_end ORDER BY valid_from, version_id))::INTEGER
        AS version_number,
    ticker, cik, metric, 'quarter' AS period_grain, period_start, period_end, value,
    long_version_id AS annual_version_id,
    short_version_id AS nine_month_version_id,
    valid_from, valid_to,
    valid_to IS NULL AS is_current,
    version_number > 1 AS is_restatement
FROM @unreported_quarters
WHERE long_grain = 'annual' AND short_days BETWEEN 260 AND 285
