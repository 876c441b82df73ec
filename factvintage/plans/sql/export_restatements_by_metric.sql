WITH history AS @fact_versions
SELECT
    v.metric,
    count(DISTINCT v.fact_key) AS facts,
    count(DISTINCT p.fact_key) AS facts_restated,
    ((20000 * facts_restated + facts) // (2 * facts)) / 10000 AS share_restated,
    count(if(NOT v.is_tag_switch AND NOT p.is_scale_error, 1, NULL)) AS genuine_revisions,
    count(if(v.is_tag_switch, 1, NULL)) AS tag_switches,
    count(if(p.is_scale_error, 1, NULL)) AS scale_error_corrections
FROM history v LEFT JOIN history p ON p.fact_key = v.fact_key AND p.valid_to = v.valid_from
GROUP BY v.metric
