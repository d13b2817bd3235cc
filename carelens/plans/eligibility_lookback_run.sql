-- The stored eligibility table after a refresh of 2026-03-01 and a daily run of 2026-03-25.
SELECT s.*, CASE WHEN coverage_effective_date BETWEEN DATE '2025-12-25' AND DATE '2026-03-25' THEN 'lookback' ELSE 'refresh' END AS written_by
FROM {stg_eligibility_members} s JOIN eligibility_raw r ON r.source_file = s.source_file AND r.line_no = s.line_no
WHERE coverage_effective_date BETWEEN DATE '2025-12-25' AND DATE '2026-03-25'
   OR (r.loaded_at < TIMESTAMP '2026-03-01' AND (coverage_effective_date IS NULL OR coverage_effective_date >= DATE '2019-03-25'))
