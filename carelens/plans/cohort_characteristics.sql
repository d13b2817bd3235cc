-- Patients of each condition cohort at first diagnosis, by characteristic and value.
WITH o AS (SELECT person_id, condition_concept_id AS c, condition_start_date AS d FROM {omop_condition_occurrence} WHERE condition_concept_id IS NOT NULL),
m AS (
  SELECT c, person_id, idx, p.gender, p.state, date_diff('year', birthdate, idx)
         - CASE WHEN (month(idx), day(idx)) < (month(birthdate), day(birthdate)) THEN 1 ELSE 0 END AS age
  FROM (SELECT c, person_id, MIN(d) AS idx FROM o GROUP BY ALL) JOIN patients p ON p.id = person_id
), x AS (
  SELECT c, 'gender' AS characteristic, CASE WHEN gender = 'M' THEN 'Male' WHEN gender = 'F' THEN 'Female' ELSE 'Unknown' END AS value, person_id FROM m
  UNION ALL SELECT c, 'age_bucket', CASE WHEN age < 18 THEN '0-17' WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44'
                                         WHEN age < 60 THEN '45-59' WHEN age < 75 THEN '60-74' ELSE '75+' END, person_id FROM m
  UNION ALL SELECT c, 'state', state, person_id FROM m
  UNION ALL SELECT c, 'prior_visit', encounterclass, person_id FROM m JOIN encounters e ON e.patient = person_id
                   AND CAST(e.start AS DATE) BETWEEN idx - 365 AND idx - 1
  UNION ALL SELECT m.c, 'prior_condition', CAST(o.c AS VARCHAR), person_id FROM m JOIN o USING (person_id) WHERE o.c <> m.c AND o.d < idx
)
SELECT c AS condition_concept_id, characteristic, value, COUNT(DISTINCT person_id) AS patients, n AS cohort_size, COUNT(DISTINCT person_id) * 100.0 / n AS pct
FROM x JOIN (SELECT c, COUNT(DISTINCT person_id) AS n FROM m GROUP BY c) USING (c) WHERE value IS NOT NULL GROUP BY c, characteristic, value, n
