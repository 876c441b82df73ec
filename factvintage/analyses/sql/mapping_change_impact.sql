-- Every map's metrics go through the build side by side, each prefixed with its map's number.
WITH maps AS (
    SELECT
        *,
        dense_rank() OVER (ORDER BY draft) || ':' || metric AS scoped_metric
    FROM (SELECT * FROM concept_map_drafts UNION ALL BY NAME SELECT * FROM concept_map)
    WHERE source_concept || metric || priority || unit NOTNULL
), tallies AS MATERIALIZED (
    WITH concept_map AS MATERIALIZED (
        SELECT source_concept, scoped_metric AS metric, min(priority) AS priority, unit
        FROM maps
        GROUP BY ALL
    )
    SELECT
        metric AS scoped_metric,
        count(DISTINCT fact_key) AS facts,
        count(DISTINCT if(is_restatement, fact_key, NULL)) AS restated,
        count_if(is_tag_switch)::BIGINT AS switches
    FROM @fact_versions
    GROUP BY metric
), figures AS (
    SELECT DISTINCT draft, metric, facts, restated, switches
    FROM maps JOIN tallies USING (scoped_metric)
), live AS (
    SELECT d.draft, f.* EXCLUDE (draft)
    FROM figures f, (SELECT DISTINCT draft FROM concept_map_drafts) d
    WHERE f.draft IS NULL
)
SELECT
    draft, metric,
    ifnull(p.facts, 0) AS facts,
    ifnull(p.restated, 0) AS facts_restated,
    ifnull(p.switches, 0) AS tag_switches,
    ifnull(live.facts, 0) AS live_facts,
    ifnull(live.restated, 0) AS live_facts_restated,
    ifnull(live.switches, 0) AS live_tag_switches
FROM (SELECT * FROM figures WHERE draft NOTNULL) p FULL JOIN live USING (draft, metric)
