SELECT
    row_id, fact_key, place AS expected_version, next_valid_from,
    (version_number <> place) IS TRUE AS misnumbered,
    (valid_to <= valid_from) IS TRUE AS empty_window,
    next_valid_from NOTNULL AND (valid_to = next_valid_from) IS NOT TRUE AS broken_link
FROM @imported_timeline
WHERE misnumbered OR empty_window OR broken_link
