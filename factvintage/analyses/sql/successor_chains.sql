WITH RECURSIVE links AS (
    SELECT p.cik, min(d.cik) AS successor
    FROM @padded_predecessors p JOIN @last_directory_entries d USING (ticker)
    WHERE d.cik <> p.cik
    GROUP BY p.cik
), starts AS (SELECT DISTINCT cik FROM @padded_predecessors), walks AS (
    SELECT cik, [cik] AS path FROM starts
    UNION ALL
    SELECT w.cik, list_append(path, successor)
    FROM walks w JOIN links l ON l.cik = path[-1]
    WHERE successor NOT IN path
)
SELECT cik, path[-1] AS final_cik, (len(path) - 1)::INTEGER AS hops, path IS NULL AS endless
FROM starts
LEFT JOIN (SELECT * FROM walks WHERE path[-1] NOT IN (SELECT cik FROM links)) USING (cik)
