-- Persons and the member ids they were delivered under.
WITH rows AS (
  SELECT mem_id, loaded_at, coalesce(upper(trim(first_name)), '') AS first_name, coalesce(upper(trim(last_name)), '') AS last_name,
         coalesce(upper(trim(dob)), '') AS dob
  FROM eligibility_raw WHERE mem_id <> ''
), resolved AS (
  SELECT mem_id, loaded_at, first_name, last_name,
         CASE WHEN dob = '' THEN coalesce((
           SELECT MAX(o.dob) FROM rows o
           WHERE o.mem_id = r.mem_id AND o.first_name = r.first_name AND o.last_name = r.last_name AND o.dob <> ''
           HAVING COUNT(DISTINCT o.dob) = 1), '') ELSE dob END AS dob
  FROM rows r
), persons AS (
  SELECT first_name, last_name, dob, mem_id, COUNT(*) AS rows_delivered, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at
  FROM resolved GROUP BY ALL
), shared AS (
  SELECT *, COUNT(*) OVER (PARTITION BY mem_id) AS persons_on_id FROM persons
), mains AS (
  SELECT *, FIRST_VALUE(mem_id) OVER (PARTITION BY first_name, last_name, dob ORDER BY rows_delivered DESC, persons_on_id, mem_id) AS main_mem_id FROM shared
)
SELECT first_name, last_name, dob, mem_id, rows_delivered, first_loaded_at, last_loaded_at, main_mem_id, mem_id = main_mem_id AS is_main, persons_on_id
FROM mains
