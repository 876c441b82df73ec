WITH d AS (SELECT *, row_number() OVER () AS line FROM concept_map_drafts)
SELECT draft, metric AS subject, 'mixed unit or balance type' AS problem
FROM d a JOIN d b USING (draft, metric)
WHERE a.unit <> b.unit OR a.balance_type <> b.balance_type
UNION
SELECT draft, metric, 'duplicate priority ' || priority
FROM d a JOIN d b USING (draft, metric, priority)
WHERE a.line <> b.line
UNION
SELECT draft, source_concept, 'tag listed twice'
FROM d a JOIN d b USING (draft, source_concept)
WHERE a.line <> b.line
UNION SELECT draft, 'source_concept', 'null value' FROM d WHERE source_concept IS NULL
UNION SELECT draft, 'metric', 'null value' FROM d WHERE metric IS NULL
UNION SELECT draft, 'priority', 'null value' FROM d WHERE priority IS NULL
