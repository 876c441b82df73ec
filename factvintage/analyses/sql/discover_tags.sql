WITH latest AS (
    SELECT DISTINCT ON (ticker, concept, unit) *
    FROM @document_entries
    WHERE regexp_matches(concept, 'Debt|Borrowing', 'i') AND starts_with(form, '10-K')
    ORDER BY
        ticker, concept, unit, ifnull(period_end, '') DESC, ifnull(filed_date, '') DESC,
        file_name, list_position
)
SELECT
    ticker, concept, l.unit, ifnull(metric, '-') AS mapped_to, period_start, period_end, value,
    value / if(l.unit = 'USD', 1e9, 1e6) AS scaled_value,
    CASE l.unit WHEN 'USD' THEN 'B' WHEN 'shares' THEN 'M sh' ELSE l.unit END AS suffix
FROM latest l LEFT JOIN concept_map ON source_concept = concept
WHERE period_end >= '2020-01-01'
