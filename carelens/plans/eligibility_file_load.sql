-- Rows loaded, distinct trimmed member ids and load-time range per delivered file.
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS rows_loaded,
       CAST(COUNT(DISTINCT CASE WHEN trim(mem_id) <> '' THEN trim(mem_id) END) AS BIGINT) AS distinct_members,
       MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
FROM eligibility_raw
WHERE regexp_matches(source_file, 'eligibility.*\.csv$', 'i')
GROUP BY source_file
