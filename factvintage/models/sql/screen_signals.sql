SELECT cik, as_of_date, COLUMNS('^f_') FROM @monthly_scores
