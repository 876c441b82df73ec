WITH balances AS (
    SELECT ticker, period_end, metric, max(value) AS amount
    FROM @fundamentals
    WHERE is_current AND period_grain = 'instant'
    GROUP BY ALL
)
SELECT
    ticker,
    CASE
        WHEN p.amount > b.amount THEN 'both: paper exceeds borrowings (likely reclassified)'
        WHEN p.amount <= b.amount THEN 'both: paper within borrowings'
        ELSE if(p.amount IS NULL, 'borrowings only', 'commercial paper only')
    END AS pattern,
    count(*) AS balance_sheets, min(period_end) AS first_period, max(period_end) AS last_period
FROM (SELECT * FROM balances WHERE metric = 'commercial_paper') p
FULL JOIN (SELECT * FROM balances WHERE metric = 'short_term_borrowings') b
    USING (ticker, period_end)
GROUP BY ALL
