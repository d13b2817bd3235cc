-- Rows, nulls, empties, distinct values and min/max of every delivered eligibility field.
WITH base AS (
  SELECT mem_id, first_name, last_name, dob, email, phone, address, city, state, zip_code,
         effective_date, termination_date, covered_relation, plan_type, metal_level, hsa_eligible,
         subscriber_id, employer_group, coverage_tier, monthly_premium FROM eligibility_raw
), long AS (
  SELECT column_name, value FROM base UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    mem_id, first_name, last_name, dob, email, phone, address, city, state, zip_code,
    effective_date, termination_date, covered_relation, plan_type, metal_level, hsa_eligible,
    subscriber_id, employer_group, coverage_tier, monthly_premium))
)
SELECT column_name, CAST(COUNT(*) AS BIGINT) AS total,
       CAST(COUNT(*) FILTER (WHERE value IS NULL) AS BIGINT) AS nulls,
       CAST(COUNT(*) FILTER (WHERE value = '') AS BIGINT) AS empty,
       CAST(COUNT(DISTINCT CASE WHEN value <> '' THEN value END) AS BIGINT) AS distinct_values,
       MIN(CASE WHEN value <> '' THEN value END) AS min_value,
       MAX(CASE WHEN value <> '' THEN value END) AS max_value
FROM long GROUP BY column_name
