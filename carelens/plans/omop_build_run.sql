-- Rows written per common-data-model table by one build run.
WITH p AS (
  SELECT id AS person_id, state, deathdate AS death_date,
         2026 - year(birthdate) - CASE WHEN 1 < month(birthdate) OR (1 = month(birthdate) AND 1 < day(birthdate)) THEN 1 ELSE 0 END AS age_year,
         CASE WHEN gender = 'M' THEN 'Male' WHEN gender = 'F' THEN 'Female' ELSE 'Unknown' END AS gender
  FROM patients
), r AS (
  SELECT c.code AS condition_code,
         CASE WHEN p.age_year < 18 THEN '0-17' WHEN p.age_year < 30 THEN '18-29' WHEN p.age_year < 45 THEN '30-44'
              WHEN p.age_year < 60 THEN '45-59' WHEN p.age_year < 75 THEN '60-74' ELSE '75+' END AS age_bucket,
         p.gender, p.state, c.patient AS person_id,
         CASE WHEN c.stop IS NULL AND (p.death_date IS NULL OR c.start <= p.death_date) THEN 1 ELSE 0 END AS is_active
  FROM conditions c JOIN p ON c.patient = p.person_id
), g AS (
  SELECT condition_code, age_bucket, gender, state, CAST(COUNT(DISTINCT person_id) AS BIGINT) AS patient_count,
         CAST(COUNT(*) AS BIGINT) AS total_occurrences, CAST(SUM(is_active) AS BIGINT) AS active_count
  FROM r GROUP BY ALL
)
SELECT 'person' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM patients
UNION ALL SELECT 'condition_occurrence', CAST(COUNT(*) AS BIGINT) FROM conditions
UNION ALL SELECT 'visit_occurrence', CAST(COUNT(*) AS BIGINT) FROM encounters
UNION ALL SELECT 'condition_prevalence', CAST(COUNT(*) AS BIGINT) FROM g
