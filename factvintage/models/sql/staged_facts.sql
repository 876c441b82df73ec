WITH owners AS (
    SELECT ticker, min(cik) AS owner
    FROM (SELECT ticker, cik FROM raw_facts EXCEPT SELECT ticker, cik FROM @padded_predecessors)
    GROUP BY ticker
), copies AS (
    SELECT
        ticker, coalesce(owner, a.cik) AS cik, a.cik AS filer_cik, entity_name, concept, unit,
        period_start, period_end, value, accession_number, fiscal_year, fiscal_period, form,
        filed_date, frame, loaded_at
    FROM @accepted_facts a LEFT JOIN owners USING (ticker)
)
SELECT
    md5(concat(
        cik, '|', concept, '|', unit, '|', period_start, '|', period_end, '|', accession_number
    )) AS fact_id,
    *,
    if(period_start IS NULL, 'instant', 'duration') AS period_type,
    (period_end - period_start + 1)::INTEGER AS duration_days,
    ends_with(form, '/A') AS is_amendment
FROM copies
WINDOW preference AS (
    PARTITION BY fact_id
    ORDER BY
        frame, value, ticker, filer_cik, entity_name, fiscal_year, fiscal_period, form, filed_date,
        loaded_at
)
QUALIFY row_number() OVER preference = 1
