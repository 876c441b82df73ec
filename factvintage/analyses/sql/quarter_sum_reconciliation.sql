WITH sums AS (
    SELECT cik, metric, period_start, period_end, max(value) AS quarter_sum
    FROM @trailing_year_versions
    WHERE valid_to IS NULL
    GROUP BY ALL
)
SELECT
    version_id, cik, metric, period_end, value AS annual_value, quarter_sum,
    CASE abs(value - quarter_sum) > 0.0001 * greatest(abs(value), abs(quarter_sum))
        WHEN true THEN 'mismatch' WHEN false THEN 'ok' ELSE 'incomplete'
    END AS status
FROM @fundamentals LEFT JOIN sums USING (cik, metric, period_start, period_end)
WHERE is_current AND period_grain = 'annual' AND metric IN @flow_metrics
