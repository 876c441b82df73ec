SELECT fact_key, sum(is_current IS TRUE)::BIGINT AS current_versions
FROM imported_versions
GROUP BY fact_key
HAVING current_versions <> 1
