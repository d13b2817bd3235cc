-- Clean active roster: padded zips, first row per member in file order, active, dob present (as_of 2026-03-25).
WITH z AS (
  SELECT * REPLACE (
    CASE WHEN regexp_matches(trim(zip_code), '^[0-9]+$') THEN
      CASE WHEN length(coalesce(nullif(ltrim(trim(zip_code), '0'), ''), '0')) < 5
           THEN lpad(coalesce(nullif(ltrim(trim(zip_code), '0'), ''), '0'), 5, '0')
           ELSE coalesce(nullif(ltrim(trim(zip_code), '0'), ''), '0') END
    ELSE '' END AS zip_code)
  FROM eligibility_raw
), f AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY mem_id ORDER BY loaded_at, source_file, line_no) AS k FROM z
), t AS (
  SELECT *, CASE WHEN regexp_matches(termination_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(try_strptime(termination_date, '%Y-%m-%d') AS DATE) END AS term
  FROM f WHERE k = 1
)
SELECT mem_id, first_name, last_name, dob, email, phone, address, city, state, zip_code, effective_date,
       termination_date, covered_relation, plan_type, metal_level, hsa_eligible, subscriber_id,
       employer_group, coverage_tier, monthly_premium, source_file, line_no
FROM t
WHERE (termination_date = 'Active' OR term IS NULL OR term >= DATE '2026-03-25')
  AND NOT (dob IS NULL OR dob = '')
