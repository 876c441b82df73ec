WITH sound AS (SELECT * FROM @fundamentals WHERE NOT is_scale_error)
SELECT
    n.version_id AS numerator_version_id,
    d.version_id AS denominator_version_id,
    n.cik, n.period_start, n.period_end,
    n.value / nullif(d.value, 0) AS ratio,
    greatest(n.valid_from, d.valid_from) AS valid_from,
    least(n.valid_to, d.valid_to) AS valid_to
FROM sound n JOIN sound d USING (cik, period_end)
WHERE n.metric = 'net_income' AND d.metric = 'revenue'
    AND n.period_start IS NOT DISTINCT FROM d.period_start
    AND (n.valid_to <= d.valid_from OR d.valid_to <= n.valid_from) IS NOT TRUE
