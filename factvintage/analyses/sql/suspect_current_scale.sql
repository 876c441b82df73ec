WITH live AS (SELECT * FROM @fact_versions WHERE is_current AND value <> 0), series AS (
    SELECT cik, metric, period_grain, median(abs(value)) AS typical_value
    FROM live
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT
    version_id, cik, metric, period_grain, period_end, value, typical_value,
    if(abs(value) > typical_value, 'too_large', 'too_small') AS direction
FROM live JOIN series USING (cik, metric, period_grain)
WHERE greatest(abs(value), typical_value) >= 300 * least(abs(value), typical_value)
