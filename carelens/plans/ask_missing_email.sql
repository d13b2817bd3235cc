-- Rows and distinct member ids with a blank email.
SELECT CAST(COUNT(*) AS BIGINT) AS rows_missing, CAST(COUNT(DISTINCT mem_id) AS BIGINT) AS members_missing
FROM eligibility_raw WHERE email IS NULL OR trim(email) = ''
