WITH kept AS (
    SELECT fact_key, valid_from, max(row_id) AS last_row, max_by(value, row_id) AS amount
    FROM imported_versions
    WHERE valid_from NOTNULL AND isfinite(value)
    GROUP BY ALL
), starts AS (
    SELECT *, lag(amount) OVER (PARTITION BY fact_key ORDER BY valid_from) AS before
    FROM kept
    QUALIFY (abs(amount - before) > 0.0001 * greatest(abs(amount), abs(before))) IS NOT FALSE
)
SELECT
    fact_key,
    (row_number() OVER history)::INTEGER AS version_number,
    last_row AS row_id,
    amount AS value,
    valid_from,
    lead(valid_from) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW history AS (PARTITION BY fact_key ORDER BY valid_from)
