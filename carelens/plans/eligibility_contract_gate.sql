-- Contract row rules per raw eligibility row, with the good/quarantine gate and fatal files (as_of 2026-03-25).
WITH p AS (
  SELECT *,
    CASE WHEN regexp_matches(dob, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS d_dob,
    CASE WHEN regexp_matches(effective_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(effective_date, '%Y-%m-%d') AS DATE) END AS d_eff,
    CASE WHEN regexp_matches(termination_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(termination_date, '%Y-%m-%d') AS DATE) END AS d_term,
    COUNT(*) OVER (PARTITION BY source_file, trim(mem_id)) AS same_id
  FROM eligibility_raw
), checks AS (
  SELECT source_file, line_no, mem_id, list_sort(list_filter([
    CASE WHEN covered_relation = 'Child' AND d_dob IS NOT NULL AND d_eff IS NOT NULL AND
              year(d_eff) - year(d_dob) - CASE WHEN month(d_eff) < month(d_dob) OR (month(d_eff) = month(d_dob) AND day(d_eff) < day(d_dob)) THEN 1 ELSE 0 END >= 26
         THEN 'child_age' END,
    CASE WHEN d_dob IS NULL OR d_dob > DATE '2026-03-25' OR d_dob < DATE '1906-03-25' THEN 'dob_invalid' END,
    CASE WHEN d_eff IS NULL OR d_eff > DATE '2026-03-25' THEN 'effective_invalid' END,
    CASE WHEN mem_id IS NOT NULL AND same_id > 1 THEN 'mem_id_duplicate' END,
    CASE WHEN mem_id IS NULL OR mem_id = '' THEN 'mem_id_missing' END,
    CASE WHEN coalesce(covered_relation = 'Self', false) = false AND (subscriber_id IS NULL OR subscriber_id = '') THEN 'subscriber_missing' END,
    CASE WHEN NOT coalesce(termination_date = 'Active', false) AND NOT coalesce(d_term >= d_eff, false) THEN 'termination_invalid' END,
    CASE WHEN NOT coalesce(state IN ('AL','AK','AZ','AR','CA','CO','CT','DE','FL','GA','HI','ID','IL','IN','IA','KS','KY','LA','ME','MD','MA','MI','MN','MS','MO','MT','NE','NV','NH','NJ','NM','NY','NC','ND','OH','OK','OR','PA','RI','SC','SD','TN','TX','UT','VT','VA','WA','WV','WI','WY','DC')
                       AND covered_relation IN ('Self','Spouse','Child','Domestic Partner')
                       AND plan_type IN ('HMO','PPO','EPO','HDHP','POS')
                       AND metal_level IN ('Bronze','Silver','Gold','Platinum')
                       AND coverage_tier IN ('Employee','Employee+Spouse','Employee+Children','Family'), false)
         THEN 'value_set' END,
    CASE WHEN NOT coalesce(regexp_matches(zip_code, '^[0-9]{5}(-[0-9]{4})?$'), false) THEN 'zip_format' END
  ], lambda x: x IS NOT NULL)) AS failed,
  CASE WHEN coalesce((plan_type IN ('HMO','EPO') AND NOT coalesce(metal_level IN ('Silver','Gold'), false))
                     OR (plan_type = 'HDHP' AND NOT coalesce(metal_level = 'Bronze', false)), false)
       THEN ['plan_metal'] ELSE [] END AS warnings
  FROM p
), fatal AS (
  SELECT source_file, bool_or(list_contains(failed, 'mem_id_missing') OR list_contains(failed, 'mem_id_duplicate')) AS file_fatal
  FROM checks GROUP BY source_file
)
SELECT c.source_file, c.line_no, c.mem_id, c.failed, CAST(c.warnings AS VARCHAR[]) AS warnings,
       CASE WHEN len(c.failed) > 0 THEN 'quarantine' ELSE 'good' END AS gate, f.file_fatal
FROM checks c JOIN fatal f ON c.source_file = f.source_file
