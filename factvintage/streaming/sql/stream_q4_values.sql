WITH raw_facts AS (
    SELECT f.*, try_cast(period_end AS DATE) - try_cast(period_start AS DATE) + 1 AS days
    FROM fact_feed f JOIN concept_map m ON source_concept = concept
    WHERE m.unit = 'USD' AND balance_type = 'duration'
        AND (days BETWEEN 260 AND 285 OR days BETWEEN 350 AND 380 AND starts_with(form, '10-K'))
), latest AS @latest_reports
SELECT
    ticker, metric,
    y.period_start AS year_start,
    n.period_end + 1 AS period_start,
    y.period_end,
    y.accession_number AS annual_accession,
    n.accession_number AS nine_month_accession,
    y.value - n.value AS value,
    greatest(y.filed_date, n.filed_date) + 1 AS known_from
FROM latest y JOIN latest n USING (ticker, metric, period_start)
WHERE y.period_end - n.period_end BETWEEN 80 AND 100
