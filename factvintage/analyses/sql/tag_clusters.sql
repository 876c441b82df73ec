WITH RECURSIVE links AS (
    SELECT unnest([concept_a, concept_b]) AS concept, unnest([concept_b, concept_a]) AS other
    FROM @tag_pair_agreement
    WHERE comparisons >= 20 AND agreements * 10 >= comparisons * 9
), reach AS (
    SELECT * FROM links
    UNION
    SELECT r.concept, l.other FROM reach r JOIN links l ON l.concept = r.other
)
SELECT
    concept,
    min(other) AS cluster_name,
    count(*) AS cluster_size,
    min(own.metric) AS mapped_metric,
    count(DISTINCT theirs.metric) AS cluster_metrics,
    if(cluster_metrics = 1 AND mapped_metric IS NULL, min(theirs.metric), NULL) AS proposed_metric
FROM reach
LEFT JOIN concept_map own ON own.source_concept = concept
LEFT JOIN concept_map theirs ON theirs.source_concept = other
GROUP BY concept
