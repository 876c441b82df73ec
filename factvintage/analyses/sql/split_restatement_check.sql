WITH shares AS (SELECT * FROM @fact_versions WHERE metric = 'diluted_shares'),
known AS (SELECT DISTINCT * FROM stock_splits WHERE isfinite(split_ratio) AND split_ratio > 0)
SELECT
    v.version_id, v.ticker, v.period_end,
    min(v.value / nullif(p.value, 0)) AS observed_ratio,
    count(split_ratio) AS splits,
    product(split_ratio) AS expected_ratio,
    CASE
        WHEN splits = 0 THEN 'no_split'
        WHEN abs(observed_ratio - expected_ratio) <= 0.01 * expected_ratio THEN 'explained'
        ELSE 'mismatch'
    END AS verdict
FROM shares v
JOIN shares p ON p.fact_key = v.fact_key AND p.version_number = v.version_number - 1
LEFT JOIN known s
    ON s.ticker = v.ticker
    AND split_date > p.last_confirmed_date AND split_date <= v.first_filed_date
WHERE NOT v.is_tag_switch
GROUP BY v.version_id, v.ticker, v.period_end
