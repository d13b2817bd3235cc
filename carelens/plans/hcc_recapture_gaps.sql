-- Risk conditions of active members from 2025 with their first record in 2026 (as_of 2026-03-25).
WITH records AS (
  SELECT c.mem_id, c.claim_id, c.claim_date, d.hcc_code, d.hcc_weight
  FROM medical_claims c JOIN claim_diagnoses d ON c.claim_id = d.claim_id
  UNION ALL
  SELECT c.mem_id, c.claim_id, c.claim_date, s.hcc_code, s.hcc_weight
  FROM medical_claims c JOIN {code_seed_load} s
    ON upper(regexp_replace(c.primary_diagnosis, '[\s.]', '', 'g')) = upper(regexp_replace(s.icd10_code, '[\s.]', '', 'g'))
  WHERE s.status IN ('good', 'repaired')
), last_year AS (
  SELECT mem_id, hcc_code, MAX(claim_date) AS last_recorded, COUNT(DISTINCT claim_id) AS claims_last_year, MAX(hcc_weight) AS hcc_weight
  FROM records WHERE year(claim_date) = 2025 AND hcc_code <> '' GROUP BY mem_id, hcc_code
), this_year AS (
  SELECT mem_id, hcc_code, MIN(claim_date) AS recaptured_on
  FROM records WHERE claim_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-25' GROUP BY mem_id, hcc_code
)
SELECT l.*, t.recaptured_on, t.recaptured_on IS NULL AS is_gap
FROM last_year l LEFT JOIN this_year t USING (mem_id, hcc_code)
WHERE mem_id IN (SELECT member_id FROM {member_roster} WHERE enrollment_status = 'Active')
