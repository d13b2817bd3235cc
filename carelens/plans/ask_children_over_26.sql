-- Children whose whole-year age at 2026-03-25 is over 26.
WITH r AS (
  SELECT *, CASE WHEN regexp_matches(dob, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                 THEN CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) END AS d
  FROM eligibility_raw
), a AS (
  SELECT *, CAST(2026 - year(d) - CASE WHEN 3 < month(d) OR (3 = month(d) AND 25 < day(d)) THEN 1 ELSE 0 END AS INTEGER) AS age
  FROM r
)
SELECT mem_id, dob, age, source_file, line_no FROM a
WHERE covered_relation = 'Child' AND age > 26
