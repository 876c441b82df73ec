WITH hindsight AS (
    WITH source_fundamentals AS (
        SELECT * REPLACE (
            false AS is_scale_error,
            first(value) OVER (PARTITION BY fact_key ORDER BY valid_from DESC, version_id) AS value
        )
        FROM @fundamentals
    )
    SELECT * FROM @scores_of_fundamentals
)
SELECT
    cik, as_of_date, s.f_score, s.f_score_signals_available,
    h.f_score AS hindsight_f_score,
    h.f_score_signals_available AS hindsight_signals_available,
    h.f_score - s.f_score AS score_bias
FROM @screen_signals s LEFT JOIN hindsight h USING (cik, as_of_date)
