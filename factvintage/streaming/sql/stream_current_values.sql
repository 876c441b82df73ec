WITH everything AS @loaded_and_fed_facts
SELECT * FROM (WITH raw_facts AS (SELECT * FROM everything) SELECT * FROM @latest_reports)
