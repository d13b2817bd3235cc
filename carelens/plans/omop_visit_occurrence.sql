-- Visit occurrences with visit concept, visit type concept and whole-day length of stay.
WITH v AS (
  SELECT *, CASE encounterclass WHEN 'encounter' THEN 44814707 WHEN 'emergency' THEN 9203 WHEN 'inpatient' THEN 9201
              WHEN 'outpatient' THEN 9202 WHEN 'ambulatory' THEN 44814707 WHEN 'wellcare' THEN 44814708
              WHEN 'telehealth' THEN 508142 WHEN 'urgentcare' THEN 9203 END AS visit_concept_id
  FROM encounters
)
SELECT id AS encounter_id, patient AS patient_id, visit_concept_id, start AS visit_start_datetime,
       stop AS visit_end_datetime,
       CAST(coalesce(trunc((epoch_us(stop) - epoch_us(start)) / 86400000000.0), 0) AS INTEGER) AS visit_los,
       code AS cpt_code, description AS visit_description, reasondescription AS reason_description,
       encounterclass AS visit_source_value,
       CASE WHEN visit_concept_id = 9201 THEN 32035 WHEN visit_concept_id = 9203 THEN 32036 ELSE 44814717 END
         AS visit_type_concept_id
FROM v
