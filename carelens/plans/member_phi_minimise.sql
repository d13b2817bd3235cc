-- Eligibility rows without the columns tagged as protected health information.
SELECT mem_id, city, state, zip_code, effective_date, termination_date, covered_relation, plan_type,
       metal_level, hsa_eligible, subscriber_id, employer_group, coverage_tier, monthly_premium,
       source_file, line_no, loaded_at
FROM eligibility_raw
