WITH days AS MATERIALIZED @daily_reports, history AS MATERIALIZED @fact_versions, classes AS (
    SELECT metric, fact_key, 'same_day_replaced' AS report_class
    FROM (
        SELECT metric, fact_key, accession_number FROM @mapped_facts
        EXCEPT
        SELECT metric, fact_key, accession_number FROM days
    )
    UNION ALL
    SELECT metric, fact_key, if(value = previous_report_value, 'unchanged', 'rounding_noise')
    FROM days
    WHERE NOT starts_version
    UNION ALL
    SELECT
        metric, fact_key,
        CASE
            WHEN version_number = 1 THEN 'first'
            WHEN lag(is_scale_error) OVER (PARTITION BY fact_key ORDER BY valid_from)
                THEN 'scale_correction'
            WHEN is_tag_switch THEN 'tag_switch'
            ELSE 'genuine_revision'
        END
    FROM history
)
SELECT metric, report_class, count(*) AS reports, count(DISTINCT fact_key) AS facts
FROM classes
GROUP BY ALL
