SELECT
    long_version_id, short_version_id, cik, metric,
    if(long_days <= 195, 2, 3) AS fiscal_quarter,
    period_start, period_end, value, valid_from, valid_to
FROM @unreported_quarters
WHERE long_days BETWEEN 170 AND 195 OR long_days BETWEEN 260 AND 285
