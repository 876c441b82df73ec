WITH raw_facts AS @flattened_documents SELECT * FROM @screening_monthly(2026-06-30)
