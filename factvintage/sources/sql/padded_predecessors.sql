SELECT ticker, repeat('0', 10 - length(cik)) || cik AS cik FROM predecessor_ciks
