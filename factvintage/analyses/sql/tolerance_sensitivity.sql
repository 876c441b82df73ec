WITH judged AS (
    SELECT
        tolerance_ppm, metric, fact_key,
        abs(value - previous_report_value)
            > tolerance_ppm / 1e6 * greatest(abs(value), abs(previous_report_value)) AS restates
    FROM @daily_reports, unnest([0, 10, 100, 1000, 10000]) t(tolerance_ppm)
)
SELECT
    tolerance_ppm, metric,
    count(DISTINCT fact_key) AS facts,
    count_if(restates IS NOT FALSE)::BIGINT AS versions,
    count(DISTINCT if(restates, fact_key, NULL)) AS facts_ever_restated
FROM judged
GROUP BY ALL
