-- Eligibility rows aligned to the contract's nineteen typed columns.
SELECT mem_id, first_name, last_name,
       CASE WHEN regexp_matches(dob, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS dob,
       email, phone, address, city, state, zip_code,
       CASE WHEN regexp_matches(effective_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(effective_date, '%Y-%m-%d') AS DATE) END AS effective_date,
       termination_date, covered_relation, plan_type, metal_level, subscriber_id, employer_group, coverage_tier,
       CASE WHEN regexp_matches(trim(monthly_premium), '^[+-]?([0-9]{1,8})(\.[0-9]{1,2})?$')
            THEN TRY_CAST(trim(monthly_premium) AS DECIMAL(10,2)) END AS monthly_premium
FROM eligibility_raw
