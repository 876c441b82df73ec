WITH moves AS (
    SELECT metric, is_tag_switch, abs(change_vs_previous_pct) AS size
    FROM @fact_versions
    WHERE is_restatement
)
SELECT
    metric,
    count(*) AS restatements,
    count_if(is_tag_switch)::BIGINT AS tag_switches,
    ((2000 * tag_switches + restatements) // (2 * restatements)) / 10 AS pct_tag_switches,
    round((100 * median(if(is_tag_switch, size, NULL)))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
        AS median_pct_change_tag_switch,
    round((100 * median(if(is_tag_switch, NULL, size)))::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE
        AS median_pct_change_same_tag
FROM moves
GROUP BY metric
