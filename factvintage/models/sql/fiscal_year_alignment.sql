SELECT
    cik, as_of_date, fiscal_year_end,
    y1.fiscal_year_end AS prior_fiscal_year_end,
    y2.fiscal_year_end AS two_back_fiscal_year_end
FROM @monthly_scores
