-- Rows and distinct members per plan type text.
SELECT plan_type, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT mem_id) AS BIGINT) AS members
FROM eligibility_raw GROUP BY plan_type
