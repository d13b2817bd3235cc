-- Pages 1, 3 and 4 of every parsed statement.
WITH p AS (SELECT filename, unnest(pages) AS p FROM parsed_documents WHERE pages IS NOT NULL)
SELECT filename, p.page_number AS page_number, p.text AS text FROM p
WHERE p.page_number = 1 OR p.page_number BETWEEN 3 AND 4
