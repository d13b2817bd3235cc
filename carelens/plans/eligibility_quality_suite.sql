-- Demographics and coverage expectation results per rule; '' counts as null.
WITH r AS (
  SELECT nullif(mem_id, '') AS mem_id, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
         nullif(dob, '') AS dob, nullif(email, '') AS email, nullif(phone, '') AS phone,
         nullif(zip_code, '') AS zip_code, nullif(state, '') AS state, nullif(effective_date, '') AS effective_date,
         nullif(plan_type, '') AS plan_type, nullif(metal_level, '') AS metal_level,
         nullif(covered_relation, '') AS covered_relation, nullif(termination_date, '') AS termination_date
  FROM eligibility_raw
), p AS (
  SELECT *, CASE WHEN regexp_matches(effective_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(try_strptime(effective_date, '%Y-%m-%d') AS DATE) END AS eff
  FROM r
), dup AS (
  SELECT coalesce(SUM(n), 0) AS n FROM (SELECT mem_id, COUNT(*) AS n FROM r WHERE mem_id IS NOT NULL GROUP BY mem_id HAVING COUNT(*) > 1)
), c AS (
  SELECT 'demographics' AS suite, 'unique' AS rule, 'mem_id' AS column_name, COUNT(*) AS total, COUNT(mem_id) AS evaluated, (SELECT n FROM dup) AS failed, 1.0 AS threshold FROM p
  UNION ALL SELECT 'demographics', 'not_null', 'mem_id', COUNT(*), COUNT(*), COUNT(*) - COUNT(mem_id), 1.0 FROM p
  UNION ALL SELECT 'demographics', 'not_null', 'first_name', COUNT(*), COUNT(*), COUNT(*) - COUNT(first_name), 1.0 FROM p
  UNION ALL SELECT 'demographics', 'not_null', 'last_name', COUNT(*), COUNT(*), COUNT(*) - COUNT(last_name), 1.0 FROM p
  UNION ALL SELECT 'demographics', 'not_null', 'dob', COUNT(*), COUNT(*), COUNT(*) - COUNT(dob), 1.0 FROM p
  UNION ALL SELECT 'demographics', 'length_between', 'dob', COUNT(*), COUNT(dob), COUNT(*) FILTER (WHERE NOT length(dob) BETWEEN 8 AND 10), 1.0 FROM p
  UNION ALL SELECT 'demographics', 'match_regex', 'email', COUNT(*), COUNT(email),
         COUNT(*) FILTER (WHERE NOT regexp_matches(email, '^[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+$')), 0.95 FROM p
  UNION ALL SELECT 'demographics', 'match_regex', 'phone', COUNT(*), COUNT(phone),
         COUNT(*) FILTER (WHERE NOT regexp_matches(phone, '^\d{3}-\d{3}-\d{4}$')), 0.90 FROM p
  UNION ALL SELECT 'demographics', 'match_regex', 'zip_code', COUNT(*), COUNT(zip_code),
         COUNT(*) FILTER (WHERE NOT regexp_matches(zip_code, '^\d{5}$')), 0.99 FROM p
  UNION ALL SELECT 'demographics', 'in_set', 'state', COUNT(*), COUNT(state),
         COUNT(*) FILTER (WHERE state NOT IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY')), 1.0 FROM p
  UNION ALL SELECT 'coverage', 'not_null', 'effective_date', COUNT(*), COUNT(*), COUNT(*) - COUNT(effective_date), 1.0 FROM p
  UNION ALL SELECT 'coverage', 'of_type_date', 'effective_date', COUNT(*), COUNT(effective_date),
         COUNT(*) FILTER (WHERE effective_date IS NOT NULL AND eff IS NULL), 1.0 FROM p
  UNION ALL SELECT 'coverage', 'between', 'effective_date', COUNT(*), COUNT(effective_date),
         COUNT(*) FILTER (WHERE effective_date IS NOT NULL AND (eff IS NULL OR eff < DATE '2000-01-01' OR eff > DATE '2030-12-31')), 1.0 FROM p
  UNION ALL SELECT 'coverage', 'in_set', 'plan_type', COUNT(*), COUNT(plan_type),
         COUNT(*) FILTER (WHERE plan_type NOT IN ('HMO','PPO','EPO','HDHP','POS')), 0.99 FROM p
  UNION ALL SELECT 'coverage', 'in_set', 'metal_level', COUNT(*), COUNT(metal_level),
         COUNT(*) FILTER (WHERE metal_level NOT IN ('Bronze','Silver','Gold','Platinum')), 0.98 FROM p
  UNION ALL SELECT 'coverage', 'in_set', 'covered_relation', COUNT(*), COUNT(covered_relation),
         COUNT(*) FILTER (WHERE covered_relation NOT IN ('Self','Spouse','Child','Domestic Partner')), 1.0 FROM p
  UNION ALL SELECT 'coverage', 'not_null', 'termination_date', COUNT(*), COUNT(*), COUNT(*) - COUNT(termination_date), 0.95 FROM p
)
SELECT suite, rule, column_name, CAST(total AS BIGINT) AS total, CAST(evaluated AS BIGINT) AS evaluated,
       CAST(failed AS BIGINT) AS failed,
       CASE WHEN evaluated > 0 THEN (evaluated - failed) * 100.0 / evaluated END AS pct_ok,
       CAST(threshold AS DOUBLE) AS threshold,
       coalesce((evaluated - failed) * 100.0 / nullif(evaluated, 0) >= threshold * 100, true) AS success
FROM c
