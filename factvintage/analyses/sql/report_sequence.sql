-- Every mapped report with the value of the one filed before it.
SELECT
    *,
    lag(value) OVER (PARTITION BY fact_key ORDER BY filed_date, accession_number) AS previous_value
FROM @mapped_facts
