-- Differences of any two periods with one start that end a quarter apart.
WITH history AS @fact_versions
SELECT
    l.version_id AS long_version_id,
    s.version_id AS short_version_id,
    l.ticker, l.cik, l.metric,
    l.period_grain AS long_grain,
    l.period_end - l.period_start + 1 AS long_days,
    s.period_end - s.period_start + 1 AS short_days,
    s.period_end + 1 AS period_start,
    l.period_end,
    l.value - s.value AS value,
    greatest(l.valid_from, s.valid_from) AS valid_from,
    least(l.valid_to, s.valid_to) AS valid_to
FROM history l JOIN history s USING (cik, metric, period_start)
WHERE metric IN @flow_metrics
    AND l.period_end - s.period_end BETWEEN 80 AND 100
    AND NOT (l.is_scale_error OR s.is_scale_error)
    AND (l.valid_to <= s.valid_from OR s.valid_to <= l.valid_from) IS NOT TRUE
    AND NOT EXISTS (
        SELECT 1 FROM history q
        WHERE q.period_grain = 'quarter' AND q.cik = l.cik AND q.metric = l.metric
            AND q.period_start = s.period_end + 1 AND q.period_end = l.period_end
    )
