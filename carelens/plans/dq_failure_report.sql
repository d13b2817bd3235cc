-- Model tests with failures, ranked largest first, with the total over the reported tests (as_of 2026-03-25).
WITH stg AS (
  SELECT source_file, line_no, loaded_at, mem_id AS member_id, first_name, last_name,
         CASE WHEN regexp_matches(dob, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS date_of_birth,
         email, phone, address, city, state, lpad(trim(zip_code), 5, '0') AS zip_code,
         CASE WHEN regexp_matches(effective_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(effective_date, '%Y-%m-%d') AS DATE) END AS coverage_effective_date,
         CASE WHEN regexp_matches(termination_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(termination_date, '%Y-%m-%d') AS DATE) END AS coverage_termination_date,
         covered_relation AS relationship, upper(plan_type) AS plan_type, metal_level,
         coalesce(hsa_eligible = 'Yes', false) AS hsa_eligible
  FROM eligibility_raw
), ranked AS (
  SELECT *,
         ROW_NUMBER() OVER (PARTITION BY member_id ORDER BY coverage_effective_date DESC NULLS LAST,
                            loaded_at DESC, line_no DESC, source_file DESC) AS rn,
         BOOL_OR((coverage_termination_date IS NULL OR coverage_termination_date >= DATE '2026-03-25')
                 AND coverage_effective_date IS NOT NULL
                 AND date_trunc('month', coverage_effective_date)
                     <= date_trunc('month', coalesce(coverage_termination_date, DATE '2026-03-25')))
           OVER (PARTITION BY member_id) AS has_months
  FROM stg
), roster AS (
  SELECT *, CASE WHEN has_months THEN
              CAST(2026 - year(date_of_birth) - CASE WHEN 3 < month(date_of_birth)
                   OR (3 = month(date_of_birth) AND 25 < day(date_of_birth)) THEN 1 ELSE 0 END AS INTEGER)
            END AS age
  FROM ranked WHERE rn = 1
),
r AS (
  SELECT member_id, plan_type, coverage_termination_date,
         CASE WHEN age < 18 THEN 'Minor' WHEN age <= 25 THEN 'Young Adult' WHEN age <= 40 THEN 'Adult'
              WHEN age <= 55 THEN 'Middle' WHEN age <= 65 THEN 'Pre-Senior' ELSE 'Senior' END AS age_bucket,
         CASE WHEN coverage_termination_date < DATE '2026-03-25' THEN 'Inactive' ELSE 'Active' END AS enrollment_status,
         CASE WHEN zip_code IS NULL OR zip_code = '' THEN 1 ELSE 0 END AS missing_zip,
         CASE WHEN relationship = 'Child' AND age > 26 THEN 1 ELSE 0 END AS child_overage_flag
  FROM roster
), mm AS (
  SELECT s.member_id
  FROM stg s, LATERAL (SELECT unnest(generate_series(
           CAST(date_trunc('month', s.coverage_effective_date) AS DATE),
           CAST(date_trunc('month', coalesce(s.coverage_termination_date, DATE '2026-03-25')) AS DATE),
           INTERVAL 1 MONTH)) AS m) g
  WHERE (s.coverage_termination_date IS NULL OR s.coverage_termination_date >= DATE '2026-03-25')
    AND s.coverage_effective_date IS NOT NULL
    AND date_trunc('month', s.coverage_effective_date)
        <= date_trunc('month', coalesce(s.coverage_termination_date, DATE '2026-03-25'))
), t AS (
  SELECT 'stg_eligibility_members' AS model, 'member_id' AS column_name, 'unique' AS test,
         (SELECT COUNT(*) FROM (SELECT member_id FROM stg WHERE member_id IS NOT NULL GROUP BY member_id HAVING COUNT(*) > 1)) AS failures, 'error' AS severity
  UNION ALL SELECT 'stg_eligibility_members', 'member_id', 'not_null', COUNT(*) FILTER (WHERE member_id IS NULL), 'error' FROM stg
  UNION ALL SELECT 'stg_eligibility_members', 'date_of_birth', 'not_null', COUNT(*) FILTER (WHERE date_of_birth IS NULL), 'error' FROM stg
  UNION ALL SELECT 'stg_eligibility_members', 'date_of_birth', 'recency',
         CASE WHEN MAX(date_of_birth) < DATE '1906-03-25' THEN 1 ELSE 0 END, 'error' FROM stg
  UNION ALL SELECT 'stg_eligibility_members', 'first_name', 'not_null', COUNT(*) FILTER (WHERE first_name IS NULL), 'error' FROM stg
  UNION ALL SELECT 'stg_eligibility_members', 'last_name', 'not_null', COUNT(*) FILTER (WHERE last_name IS NULL), 'error' FROM stg
  UNION ALL SELECT 'stg_eligibility_members', 'email', 'not_null', COUNT(*) FILTER (WHERE email IS NULL), 'error' FROM stg
  UNION ALL SELECT 'stg_eligibility_members', 'zip_code', 'not_null', COUNT(*) FILTER (WHERE zip_code IS NULL), 'error' FROM stg
  UNION ALL SELECT 'stg_eligibility_members', 'state', 'not_null', COUNT(*) FILTER (WHERE state IS NULL), 'error' FROM stg
  UNION ALL SELECT 'stg_eligibility_members', 'coverage_effective_date', 'not_null', COUNT(*) FILTER (WHERE coverage_effective_date IS NULL), 'error' FROM stg
  UNION ALL SELECT 'stg_eligibility_members', 'plan_type', 'not_null', COUNT(*) FILTER (WHERE plan_type IS NULL), 'error' FROM stg
  UNION ALL SELECT 'stg_eligibility_members', 'zip_code', 'regex',
         COUNT(*) FILTER (WHERE zip_code IS NOT NULL AND NOT regexp_matches(zip_code, '^[0-9]{5}$')), 'error' FROM stg
  UNION ALL SELECT 'stg_eligibility_members', 'state', 'accepted_values',
         COUNT(DISTINCT state) FILTER (WHERE state NOT IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY')), 'error' FROM stg
  UNION ALL SELECT 'stg_eligibility_members', 'plan_type', 'accepted_values',
         COUNT(DISTINCT plan_type) FILTER (WHERE plan_type NOT IN ('HMO','PPO','EPO','HDHP','POS')), 'error' FROM stg
  UNION ALL SELECT 'stg_eligibility_members', 'metal_level', 'accepted_values',
         COUNT(DISTINCT metal_level) FILTER (WHERE metal_level NOT IN ('Bronze','Silver','Gold','Platinum')), 'error' FROM stg
  UNION ALL SELECT 'stg_eligibility_members', 'relationship', 'accepted_values',
         COUNT(DISTINCT relationship) FILTER (WHERE relationship NOT IN ('Self','Spouse','Child','Domestic Partner')), 'error' FROM stg
  UNION ALL SELECT 'member_roster', 'member_id', 'unique',
         (SELECT COUNT(*) FROM (SELECT member_id FROM r WHERE member_id IS NOT NULL GROUP BY member_id HAVING COUNT(*) > 1)), 'error'
  UNION ALL SELECT 'member_roster', 'member_id', 'not_null', COUNT(*) FILTER (WHERE member_id IS NULL), 'error' FROM r
  UNION ALL SELECT 'member_roster', 'enrollment_status', 'accepted_values',
         COUNT(DISTINCT enrollment_status) FILTER (WHERE enrollment_status NOT IN ('Active','Inactive')), 'error' FROM r
  UNION ALL SELECT 'member_roster', 'age_bucket', 'accepted_values',
         COUNT(DISTINCT age_bucket) FILTER (WHERE age_bucket NOT IN ('Minor','Young Adult','Adult','Middle','Pre-Senior','Senior')), 'error' FROM r
  UNION ALL SELECT 'member_roster', 'plan_type', 'accepted_values',
         COUNT(DISTINCT plan_type) FILTER (WHERE plan_type NOT IN ('HMO','PPO','EPO','HDHP','POS')), 'error' FROM r
  UNION ALL SELECT 'member_roster', 'child_overage_flag', 'expression', COUNT(*) FILTER (WHERE child_overage_flag <> 0), 'warn' FROM r
  UNION ALL SELECT 'member_roster', 'missing_zip', 'expression', COUNT(*) FILTER (WHERE missing_zip <> 0), 'warn' FROM r
  UNION ALL SELECT 'member_months', 'member_id', 'not_null', COUNT(*) FILTER (WHERE member_id IS NULL), 'error' FROM mm
  UNION ALL SELECT 'member_months', 'member_id', 'relationships',
         COUNT(*) FILTER (WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM r WHERE member_id IS NOT NULL)), 'error' FROM mm
)
, res AS (
  SELECT model, column_name, test, CAST(failures AS BIGINT) AS failures, severity FROM t WHERE failures > 0
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY failures DESC, model, column_name, test) AS INTEGER) AS rank,
       model, column_name, test, failures, severity, CAST(SUM(failures) OVER () AS BIGINT) AS total_failures
FROM res
