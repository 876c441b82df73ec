WITH source_fundamentals AS @fundamentals SELECT * FROM @years_of_fundamentals
