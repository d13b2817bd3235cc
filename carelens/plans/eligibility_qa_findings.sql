-- Known-defect counts of the raw eligibility rows and the error rate against the clean roster (as_of 2026-03-25).
WITH r AS (
  SELECT *, CASE WHEN regexp_matches(zip_code, '^[0-9]{1,4}$') THEN CAST(zip_code AS INTEGER) END AS zip_value,
            CASE WHEN regexp_matches(dob, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS d,
            CASE WHEN regexp_matches(termination_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(try_strptime(termination_date, '%Y-%m-%d') AS DATE) END AS term
  FROM eligibility_raw
), ids AS (
  SELECT mem_id, COUNT(*) AS n FROM eligibility_raw WHERE mem_id IS NOT NULL GROUP BY mem_id HAVING COUNT(*) > 1
), z AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches(trim(zip_code), '^[0-9]+$') THEN '0' ELSE '' END AS zip_code)
  FROM eligibility_raw
), f AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY mem_id ORDER BY loaded_at, source_file, line_no) AS k,
         CASE WHEN regexp_matches(termination_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(termination_date, '%Y-%m-%d') AS DATE) END AS term
  FROM z
), clean AS (
  SELECT COUNT(*) AS n FROM f
  WHERE k = 1 AND (termination_date = 'Active' OR term IS NULL OR term >= DATE '2026-03-25')
    AND NOT (dob IS NULL OR dob = '')
), counts AS (
  SELECT 'zip_leading_zero' AS issue, COUNT(*) FILTER (WHERE zip_value > 0) AS records FROM r
  UNION ALL SELECT 'duplicate_ids', COUNT(*) FROM ids
  UNION ALL SELECT 'duplicate_rows', coalesce(SUM(n), 0) FROM ids
  UNION ALL SELECT 'child_over_26', COUNT(*) FILTER (WHERE covered_relation = 'Child'
                     AND ROUND(date_diff('day', d, DATE '2026-03-25') / 365.25, 1) > 26) FROM r
  UNION ALL SELECT 'missing_dob', COUNT(*) FILTER (WHERE dob IS NULL OR dob = '') FROM r
  UNION ALL SELECT 'missing_email', COUNT(*) FILTER (WHERE email IS NULL OR email = '') FROM r
  UNION ALL SELECT 'missing_phone', COUNT(*) FILTER (WHERE phone IS NULL OR phone = '') FROM r
  UNION ALL SELECT 'ended_but_active', COUNT(*) FILTER (WHERE termination_date = 'Active' AND term < DATE '2026-03-25') FROM r
)
SELECT issue, CAST(records AS BIGINT) AS records,
       CAST(ROUND(CAST(records * 100.0 / (SELECT COUNT(*) FROM eligibility_raw) AS DECIMAL(38,6)), 1) AS DOUBLE) AS pct_of_rows,
       CAST(ROUND(CAST(((SELECT COUNT(*) FROM eligibility_raw) - (SELECT n FROM clean)) * 100.0
                       / (SELECT COUNT(*) FROM eligibility_raw) AS DECIMAL(38,6)), 1) AS DOUBLE) AS error_rate_pct
FROM counts
