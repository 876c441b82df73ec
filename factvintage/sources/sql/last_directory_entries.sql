SELECT DISTINCT ON (ticker) ticker, printf('%010d', cik_str) AS cik
FROM ticker_directory
ORDER BY ticker, entry_no DESC
