-- The state or tied states with the most distinct member ids.
WITH s AS (SELECT state, CAST(COUNT(DISTINCT mem_id) AS BIGINT) AS members FROM eligibility_raw GROUP BY state)
SELECT state, members FROM s WHERE members = (SELECT MAX(members) FROM s)
