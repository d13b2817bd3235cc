-- Periods in which a person has a condition, from occurrences at most 30 days apart (as_of 2026-03-25).
WITH occ AS (
  SELECT person_id, condition_concept_id, condition_start_date AS s,
         greatest(condition_start_date, coalesce(condition_end_date, (SELECT MAX(deathdate) FROM patients p WHERE p.id = person_id), DATE '2026-03-25')) AS e
  FROM {omop_condition_occurrence} WHERE condition_concept_id IS NOT NULL
), starts AS (  -- an occurrence opens an era when no earlier one reaches up to 30 days before it
  SELECT DISTINCT person_id, condition_concept_id, s FROM occ o
  WHERE NOT EXISTS (SELECT 1 FROM occ b WHERE b.person_id = o.person_id AND b.condition_concept_id = o.condition_concept_id
                    AND b.s < o.s AND b.e + 30 >= o.s)
), placed AS (
  SELECT o.*, (SELECT MAX(t.s) FROM starts t WHERE t.person_id = o.person_id AND t.condition_concept_id = o.condition_concept_id AND t.s <= o.s) AS era
  FROM occ o
)
SELECT person_id, condition_concept_id, era AS condition_era_start_date, MAX(e) AS condition_era_end_date, COUNT(*) AS condition_occurrence_count
FROM placed GROUP BY person_id, condition_concept_id, era
