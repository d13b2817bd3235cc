-- Parse status per delivered file.
SELECT filename, CASE WHEN parse_error IS NOT NULL OR pages IS NULL THEN 'failed' ELSE 'success' END AS status,
       coalesce(total_pages, 0) AS pages, CAST(coalesce(total_chars, 0) AS BIGINT) AS chars, parse_error AS error
FROM parsed_documents
