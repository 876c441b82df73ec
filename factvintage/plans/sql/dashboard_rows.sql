-- Rounding goes through the shortest decimal text of a value, so that 1.005 gives 1.01.
SELECT
    cik, ticker, company_name AS company, ifnull(sector, 'Unassigned') AS sector, as_of_date,
    fiscal_year_end, f_score,
    f_score_signals_available AS signals_available,
    signals_available = 9 AS complete_score,
    round(COLUMNS('^(gross|operating|net)_margin$')::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE,
    round(free_cash_flow_margin::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS fcf_margin,
    round(accruals_ratio::VARCHAR::DECIMAL(38, 20), 4)::DOUBLE AS accruals_ratio,
    round((total_debt / 1e9)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS total_debt_b,
    total_debt_source AS debt_source,
    round(debt_to_equity::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS debt_to_equity,
    round((revenue / 1e9)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS revenue_b,
    net_income_basis
FROM @screening_monthly
