-- Member ids on more than one row.
SELECT mem_id, CAST(COUNT(*) AS BIGINT) AS rows FROM eligibility_raw
WHERE mem_id IS NOT NULL GROUP BY mem_id HAVING COUNT(*) > 1
