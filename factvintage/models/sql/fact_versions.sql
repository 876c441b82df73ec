-- Each fact's versions as one list, in which neighbours are found by position.
WITH runs AS (
    SELECT
        fact_key, version_number, min_by(report, filed_date) AS opener,
        max(filed_date) AS last_day, count(*) AS reports
    FROM @daily_reports report
    GROUP BY fact_key, version_number
), chains AS (
    SELECT
        fact_key,
        list(
            {'value': opener.value, 'concept': opener.concept, 'filed': opener.filed_date}
            ORDER BY version_number
        ) AS chain
    FROM runs
    GROUP BY fact_key
), placed AS (
    SELECT
        opener.*, last_day, reports,
        chain[version_number - 1] AS older,
        chain[version_number + 1] AS newer,
        log10(abs(nullif(chain[-1].value, 0) / nullif(opener.value, 0))) AS decades
    FROM runs JOIN chains USING (fact_key)
)
SELECT
    md5(fact_key || '|' || version_number) AS version_id,
    fact_key, version_number, ticker, cik, metric, period_grain, period_start, period_end, value,
    older.value AS previous_version_value,
    (value - older.value) / abs(nullif(older.value, 0)) AS change_vs_previous_pct,
    concept,
    older.concept AS previous_version_concept,
    form, accession_number,
    filed_date AS first_filed_date,
    last_day AS last_confirmed_date,
    reports AS times_reported,
    filed_date + 1 AS valid_from,
    newer.filed + 1 AS valid_to,
    newer IS NULL AS is_current,
    older IS NOT NULL AS is_restatement,
    (older.concept <> concept) IS TRUE AS is_tag_switch,
    (abs(decades) > 1.5 AND abs(decades - 3 * round(decades / 3)) < 0.02) IS TRUE AS is_scale_error
FROM placed
