-- Every us-gaap entry of every readable document.
WITH docs AS (
    SELECT file_name, CASE WHEN json_valid(body) THEN body ELSE '{}' END AS doc
    FROM filer_documents
    WHERE ends_with(file_name, '.json')
), tags AS (
    SELECT
        file_name,
        coalesce(doc ->> 'cik', '') AS number,
        doc ->> 'entityName' AS entity_name,
        unnest(map_entries((doc -> 'facts' -> 'us-gaap')::MAP(VARCHAR, JSON))) AS tag
    FROM docs
), lists AS (
    SELECT
        * EXCLUDE (tag),
        tag.key AS concept,
        unnest(map_entries((tag.value -> 'units')::MAP(VARCHAR, JSON[]))) AS list
    FROM tags
), items AS (
    SELECT
        * EXCLUDE (list),
        list.key AS unit,
        unnest(list.value) AS item,
        generate_subscripts(list.value, 1) AS list_position
    FROM lists
)
SELECT
    file_name,
    list_position,
    split_part(left(file_name, -5), '__', 1) AS ticker,
    repeat('0', 10 - length(number)) || number AS cik,
    entity_name,
    'us-gaap' AS taxonomy,
    concept,
    unit,
    item ->> 'start' AS period_start,
    item ->> 'end' AS period_end,
    (item ->> 'val')::DOUBLE AS value,
    item ->> 'accn' AS accession_number,
    (item ->> 'fy')::INTEGER AS fiscal_year,
    item ->> 'fp' AS fiscal_period,
    item ->> 'form' AS form,
    item ->> 'filed' AS filed_date,
    item ->> 'frame' AS frame
FROM items
