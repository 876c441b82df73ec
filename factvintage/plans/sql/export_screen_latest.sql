SELECT * EXCLUDE (cik) FROM @dashboard_rows QUALIFY rank() OVER (ORDER BY as_of_date DESC) = 1
