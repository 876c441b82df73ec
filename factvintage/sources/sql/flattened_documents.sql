-- The raw facts of the documents, stamped with the time of their download.
SELECT e.* EXCLUDE (list_position), d.fetched_at AS loaded_at
FROM @document_entries e
JOIN concept_map m ON m.source_concept = e.concept AND m.unit = e.unit
JOIN filer_documents d ON d.file_name = e.file_name
WHERE e.form IN ('10-K', '10-K/A', '10-Q', '10-Q/A')
