WITH last_of_day AS (
    SELECT
        fact_key, filed_date, ticker, cik, metric, period_grain, period_start, period_end, value,
        concept, form, accession_number
    FROM @mapped_facts
    QUALIFY lead(value) OVER (PARTITION BY fact_key, filed_date ORDER BY accession_number) IS NULL
), steps AS (
    SELECT
        *,
        min(value) OVER day_before AS previous_report_value,
        (
            abs(value - previous_report_value)
                > 0.0001 * greatest(abs(value), abs(previous_report_value))
        ) IS NOT FALSE AS starts_version
    FROM last_of_day
    WINDOW day_before AS (
        PARTITION BY fact_key ORDER BY filed_date ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING
    )
)
SELECT
    *,
    (count_if(starts_version) OVER (PARTITION BY fact_key ORDER BY filed_date))::INTEGER
        AS version_number
FROM steps
