SELECT * FROM raw_facts UNION ALL SELECT * FROM fact_feed
