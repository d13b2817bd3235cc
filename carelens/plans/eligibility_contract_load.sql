-- Files, rows and members per load day under the data contract (as_of 2026-03-25).
WITH rows AS (
  SELECT g.*, CAST(MAX(r.loaded_at) OVER (PARTITION BY g.source_file) AS DATE) AS load_date
  FROM {eligibility_contract_gate} g JOIN eligibility_raw r ON r.source_file = g.source_file AND r.line_no = g.line_no
), accepted AS (
  SELECT mem_id, load_date, MIN(load_date) OVER (PARTITION BY mem_id) AS first_date
  FROM rows WHERE NOT file_fatal AND gate = 'good'
)
SELECT load_date, COUNT(DISTINCT source_file) AS files, COUNT(DISTINCT source_file) FILTER (file_fatal) AS files_held, COUNT(*) AS rows_in,
       COUNT(*) FILTER (NOT file_fatal AND gate = 'good') AS accepted, COUNT(*) FILTER (NOT file_fatal AND gate <> 'good') AS quarantined,
       COUNT(*) FILTER (file_fatal) AS held,
       (SELECT COUNT(DISTINCT mem_id) FROM accepted a WHERE a.load_date = rows.load_date AND first_date = a.load_date) AS members_added,
       (SELECT COUNT(DISTINCT mem_id) FROM accepted a WHERE a.load_date = rows.load_date AND first_date < a.load_date) AS members_again,
       (SELECT COUNT(DISTINCT mem_id) FROM accepted a WHERE a.load_date <= rows.load_date) AS roster_members
FROM rows GROUP BY load_date
