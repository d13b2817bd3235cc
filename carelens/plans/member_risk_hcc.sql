-- Top 100 members by category-weighted risk score over the last twelve months (as_of 2026-03-25).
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
dx AS (
  SELECT c.mem_id, c.claim_date, c.claim_id, d.dx_seq, d.icd10_code, d.hcc_code, d.hcc_weight, r.date_of_birth
  FROM medical_claims c
  JOIN claim_diagnoses d ON c.claim_id = d.claim_id
  JOIN roster r ON c.mem_id = r.member_id
  WHERE c.claim_date >= DATE '2025-03-01'
), latest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY mem_id, icd10_code
            ORDER BY claim_date DESC, claim_id DESC, dx_seq DESC, hcc_weight DESC NULLS LAST) AS k
  FROM dx
), per_member AS (
  SELECT mem_id, any_value(date_of_birth) AS dob,
         SUM(CASE WHEN k = 1 THEN CAST(hcc_weight AS DECIMAL(18,6)) END) AS total_hcc_weight,
         CAST(COUNT(DISTINCT hcc_code) AS BIGINT) AS active_hcc_count
  FROM latest GROUP BY mem_id
), scored AS (
  SELECT *, CASE WHEN dob IS NULL THEN 2.0
                 WHEN 2026 - year(dob) - CASE WHEN 3 < month(dob) OR (3 = month(dob) AND 25 < day(dob)) THEN 1 ELSE 0 END < 45 THEN 1.0
                 WHEN 2026 - year(dob) - CASE WHEN 3 < month(dob) OR (3 = month(dob) AND 25 < day(dob)) THEN 1 ELSE 0 END < 65 THEN 1.4
                 ELSE 2.0 END AS demographic_factor
  FROM per_member
), final AS (
  SELECT mem_id, dob, CAST(total_hcc_weight AS DOUBLE) AS total_hcc_weight, active_hcc_count,
         CAST(demographic_factor AS DOUBLE) AS demographic_factor,
         CAST(ROUND(total_hcc_weight * CAST(demographic_factor AS DECIMAL(2,1)), 2) AS DOUBLE) AS risk_score
  FROM scored
)
SELECT *, CASE WHEN risk_score < 1 THEN 'Low' WHEN risk_score < 2 THEN 'Moderate'
               WHEN risk_score < 3 THEN 'High' ELSE 'Very High' END AS risk_category
FROM final ORDER BY risk_score DESC NULLS LAST, mem_id LIMIT 100
