WITH q AS (
    SELECT * FROM @fundamentals
    WHERE period_grain = 'quarter' AND NOT is_scale_error AND metric IN @flow_metrics
)
SELECT * FROM (
    SELECT
        a.version_id AS version_id_1, b.version_id AS version_id_2,
        c.version_id AS version_id_3, d.version_id AS version_id_4,
        a.cik, a.metric, a.period_start, d.period_end,
        a.value + b.value + c.value + d.value AS value,
        greatest(a.valid_from, b.valid_from, c.valid_from, d.valid_from) AS valid_from,
        least(a.valid_to, b.valid_to, c.valid_to, d.valid_to) AS valid_to
    FROM q a
    JOIN q b ON b.cik = a.cik AND b.metric = a.metric AND b.period_start = a.period_end + 1
    JOIN q c ON c.cik = a.cik AND c.metric = a.metric AND c.period_start = b.period_end + 1
    JOIN q d ON d.cik = a.cik AND d.metric = a.metric AND d.period_start = c.period_end + 1
)
WHERE (valid_from < valid_to) IS NOT FALSE
