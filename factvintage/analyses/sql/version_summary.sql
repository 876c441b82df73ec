WITH per_fact AS (
    SELECT
        metric, count(*) - 1 AS revisions, count_if(is_tag_switch) AS switches,
        count_if(is_scale_error) AS errors
    FROM @fact_versions
    GROUP BY metric, fact_key
)
SELECT
    metric,
    count(*) AS facts,
    count(nullif(revisions, 0)) AS facts_ever_restated,
    ((20000 * facts_ever_restated + facts) // nullif(2 * facts, 0)) / 100 AS pct_facts_restated,
    ifnull(sum(revisions), 0)::BIGINT AS restatements,
    ifnull(sum(switches), 0)::BIGINT AS tag_switches,
    ifnull(sum(errors), 0)::BIGINT AS scale_errors
FROM per_fact
GROUP BY GROUPING SETS ((metric), ())
