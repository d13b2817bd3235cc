-- Condition occurrences with standard and source concept ids by exact code text.
SELECT encounter AS encounter_id, patient AS person_id, start AS condition_start_date, stop AS condition_end_date,
       CASE code WHEN 'E11.9' THEN 319844 WHEN 'I10' THEN 4027541 WHEN 'J44.1' THEN 255848 WHEN 'M54.5' THEN 3946111
                 WHEN 'F32.9' THEN 3520530 WHEN 'R51' THEN 4039357 WHEN 'K21.0' THEN 4000961 WHEN 'E78.5' THEN 4013720
                 WHEN 'I25.10' THEN 4052490 WHEN 'Z23' THEN 4302132 WHEN 'J45.909' THEN 259153 WHEN 'N18.3' THEN 192623
                 WHEN 'R73.03' THEN 3004418 END AS condition_concept_id,
       CASE code WHEN 'E11.9' THEN 44828250 WHEN 'I10' THEN 320128 WHEN 'J44.1' THEN 257867 WHEN 'M54.5' THEN 4029483
                 WHEN 'F32.9' THEN 3520530 WHEN 'R51' THEN 4039357 WHEN 'K21.0' THEN 4000961 WHEN 'E78.5' THEN 4013720
                 WHEN 'I25.10' THEN 4052490 WHEN 'Z23' THEN 4302132 WHEN 'J45.909' THEN 256675 WHEN 'N18.3' THEN 192623
                 WHEN 'R73.03' THEN 3004418 END AS condition_source_concept_id,
       code AS condition_source_value, 'ICD10CM' AS condition_type_concept_id, 0 AS condition_status_concept_id
FROM conditions
