-- Imported versions with their place in time and the start of the one after them.
WITH placed AS (
    SELECT *, (count(*) OVER (PARTITION BY fact_key ORDER BY valid_from, row_id))::INTEGER AS place
    FROM imported_versions
)
SELECT this.*, after.valid_from AS next_valid_from
FROM placed this
LEFT JOIN placed after ON after.fact_key = this.fact_key AND after.place = this.place + 1
