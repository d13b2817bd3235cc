-- Tests of claims and clinical records: rows that meet each test's condition, and those that break it.
WITH code AS (SELECT icd10_code FROM {code_seed_load}),
c AS (
  SELECT *, claim_type = 'inpatient' AS stay, provider_npi IN (SELECT provider_npi FROM providers) AS provider,
         primary_diagnosis IN (SELECT icd10_code FROM code WHERE icd10_code IS NOT NULL) AS diagnosis FROM medical_claims
), p AS (SELECT id, MAX(deathdate) AS died FROM patients GROUP BY id),
o AS (SELECT k.*, p.id AS known, p.died FROM conditions k LEFT JOIN p ON p.id = k.patient),
t AS (
  SELECT 'medical_claims' AS table_name, 'admit_filled' AS test, COUNT(*) FILTER (WHERE stay) AS tested, COUNT(*) FILTER (WHERE stay AND admit_date IS NULL) AS failures FROM c
  UNION ALL SELECT 'medical_claims', 'drg_filled', COUNT(*) FILTER (WHERE stay), COUNT(*) FILTER (WHERE stay AND drg_code IS NULL) FROM c
  UNION ALL SELECT 'medical_claims', 'stay_order', COUNT(discharge_date - admit_date), COUNT(*) FILTER (WHERE discharge_date < admit_date) FROM c
  UNION ALL SELECT 'medical_claims', 'provider_known', COUNT(provider_npi), COUNT(provider_npi) FILTER (WHERE NOT provider) FROM c
  UNION ALL SELECT 'medical_claims', 'diagnosis_known', COUNT(primary_diagnosis), COUNT(primary_diagnosis) FILTER (WHERE NOT diagnosis) FROM c
  UNION ALL SELECT 'medical_claims', 'cpt_format', COUNT(cpt_code), COUNT(*) FILTER (WHERE NOT regexp_full_match(cpt_code, '[0-9]{5}|[A-Z][0-9]{4}')) FROM c
  UNION ALL SELECT 'medical_claims', 'paid_limit', COUNT(paid_amount + allowed_amount), COUNT(*) FILTER (WHERE paid_amount > allowed_amount) FROM c
  UNION ALL SELECT 'claim_diagnoses', 'claim_known', COUNT(*), COUNT(*) FILTER (WHERE claim_id IS NULL OR claim_id NOT IN (SELECT claim_id FROM medical_claims WHERE claim_id IS NOT NULL)) FROM claim_diagnoses
  UNION ALL SELECT 'claim_diagnoses', 'weight_filled', COUNT(hcc_code), COUNT(hcc_code) FILTER (WHERE hcc_weight IS NULL) FROM claim_diagnoses
  UNION ALL SELECT 'encounters', 'visit_order', COUNT(stop), COUNT(*) FILTER (WHERE stop < start) FROM encounters
  UNION ALL SELECT 'conditions', 'patient_known', COUNT(*), COUNT(*) FILTER (WHERE known IS NULL) FROM o
  UNION ALL SELECT 'conditions', 'before_death', COUNT(died), COUNT(*) FILTER (WHERE start > died) FROM o
)
SELECT *, failures = 0 AS passed FROM t
