SELECT (row_number() OVER (ORDER BY relative_change DESC, metric_fact_id))::INTEGER AS position, *
FROM @largest_restatements
QUALIFY position <= 20
