-- Stored rows of the date-partitioned staging table after a full run: staged rows within seven-year retention (as_of 2026-03-25).
WITH stg AS (
  SELECT source_file, line_no, mem_id AS member_id, first_name, last_name,
         CASE WHEN regexp_matches(dob, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS date_of_birth,
         email, phone, address, city, state,
         lpad(trim(zip_code), 5, '0') AS zip_code,
         CASE WHEN regexp_matches(effective_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(effective_date, '%Y-%m-%d') AS DATE) END AS coverage_effective_date,
         CASE WHEN regexp_matches(termination_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(termination_date, '%Y-%m-%d') AS DATE) END AS coverage_termination_date,
         covered_relation AS relationship, upper(plan_type) AS plan_type, metal_level,
         coalesce(hsa_eligible = 'Yes', false) AS hsa_eligible
  FROM eligibility_raw
)
SELECT * FROM stg WHERE coverage_effective_date IS NULL OR coverage_effective_date >= DATE '2019-03-25'
