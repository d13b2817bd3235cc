-- The ten rows with the most blank file fields.
SELECT mem_id, source_file, line_no, CAST(
  (CASE WHEN mem_id IS NULL OR trim(mem_id) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN first_name IS NULL OR trim(first_name) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN last_name IS NULL OR trim(last_name) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN dob IS NULL OR trim(dob) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN email IS NULL OR trim(email) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN phone IS NULL OR trim(phone) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN address IS NULL OR trim(address) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN city IS NULL OR trim(city) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN state IS NULL OR trim(state) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN zip_code IS NULL OR trim(zip_code) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN effective_date IS NULL OR trim(effective_date) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN termination_date IS NULL OR trim(termination_date) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN covered_relation IS NULL OR trim(covered_relation) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN plan_type IS NULL OR trim(plan_type) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN metal_level IS NULL OR trim(metal_level) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN hsa_eligible IS NULL OR trim(hsa_eligible) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN subscriber_id IS NULL OR trim(subscriber_id) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN employer_group IS NULL OR trim(employer_group) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN coverage_tier IS NULL OR trim(coverage_tier) = '' THEN 1 ELSE 0 END) +
  (CASE WHEN monthly_premium IS NULL OR trim(monthly_premium) = '' THEN 1 ELSE 0 END)
  AS INTEGER) AS missing_fields
FROM eligibility_raw
ORDER BY missing_fields DESC, mem_id NULLS LAST, source_file NULLS LAST, line_no NULLS LAST
LIMIT 10
