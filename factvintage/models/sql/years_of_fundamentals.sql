-- Wide annual rows of the relation source_fundamentals, which the caller defines.
WITH known AS @snapshots_of_fundamentals, wide AS (
    PIVOT known
    ON metric IN (
        'revenue', 'cost_of_revenue', 'gross_profit', 'operating_income', 'net_income',
        'net_income_incl_nci', 'operating_cash_flow', 'capex', 'diluted_shares', 'total_assets',
        'current_assets', 'current_liabilities', 'long_term_debt', 'long_term_debt_current',
        'long_term_debt_incl_current', 'long_term_debt_incl_leases', 'total_debt_reported',
        'short_term_borrowings', 'commercial_paper', 'shareholders_equity', 'total_equity'
    )
    USING max(value)
    GROUP BY cik, as_of_date, fiscal_year_end
)
SELECT
    *,
    coalesce(short_term_borrowings, commercial_paper, 0) AS short_term_debt,
    coalesce(net_income, net_income_incl_nci) AS net_income_used,
    CASE
        WHEN net_income NOTNULL THEN 'net_income'
        WHEN net_income_incl_nci NOTNULL THEN 'net_income_incl_nci'
    END AS net_income_basis,
    coalesce(
        long_term_debt_incl_current + short_term_debt,
        long_term_debt + coalesce(long_term_debt_current, 0) + short_term_debt,
        total_debt_reported,
        long_term_debt_incl_leases + short_term_debt
    ) AS total_debt,
    CASE
        WHEN long_term_debt_incl_current NOTNULL THEN 'long_term_debt_incl_current'
        WHEN long_term_debt NOTNULL THEN 'noncurrent_plus_current'
        WHEN total_debt_reported NOTNULL THEN 'company_reported_total'
        WHEN long_term_debt_incl_leases NOTNULL THEN 'incl_finance_leases'
    END AS total_debt_source
FROM (SELECT cik, min(ticker) AS ticker, as_of_date, fiscal_year_end FROM known GROUP BY ALL)
JOIN wide USING (cik, as_of_date, fiscal_year_end)
