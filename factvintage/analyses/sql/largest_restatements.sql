SELECT
    metric_fact_id, ticker, metric, period_end, filed_date, form, previous_value, value,
    abs(move) AS relative_change,
    shown[1] || 'M -> ' || shown[2] || 'M (' || if(move > 0, '+', '') || shown[3] || '%)'
        AS revision
FROM (
    SELECT
        *,
        (value - previous_value) / nullif(abs(previous_value), 0) AS move,
        [
            if(signbit(x), '-', '') || round(abs(x)::VARCHAR::DECIMAL(38, 18), 1)
            FOR x IN [previous_value / 1e6, value / 1e6, move * 100]
        ] AS shown
    FROM @report_sequence
    WHERE value <> previous_value
)
