-- Billed against expected coverage tier per family of members covered on 2026-03-25.
WITH r AS (
  SELECT s.*, e.subscriber_id AS of, e.coverage_tier, lower(trim(s.relationship)) AS rel,
         ROW_NUMBER() OVER (PARTITION BY s.member_id ORDER BY s.coverage_effective_date DESC NULLS LAST,
                            e.loaded_at DESC, s.line_no DESC, s.source_file DESC) AS k
  FROM {stg_eligibility_members} s
  JOIN (SELECT DISTINCT source_file, line_no, subscriber_id, coverage_tier, loaded_at FROM eligibility_raw) e
    ON e.source_file = s.source_file AND e.line_no = s.line_no
), m AS (
  SELECT *, CASE WHEN rel = 'self' THEN member_id ELSE nullif(trim(of), '') END AS family FROM r
  WHERE k = 1 AND member_id <> '' AND coverage_effective_date <= DATE '2026-03-25'
    AND (coverage_termination_date IS NULL OR coverage_termination_date >= DATE '2026-03-25')
), f AS (
  SELECT family AS subscriber_id, COUNT(*) AS members, COUNT(*) FILTER (WHERE rel IN ('spouse', 'domestic partner')) AS partners,
         COUNT(*) FILTER (WHERE rel = 'child') AS children,
         MAX(regexp_replace(coverage_tier, '\s', '', 'g')) FILTER (WHERE rel = 'self') AS billed_tier
  FROM m GROUP BY family
)
SELECT *, CASE WHEN partners > 0 AND children > 0 THEN 'Family' WHEN partners > 0 THEN 'Employee+Spouse'
               WHEN children > 0 THEN 'Employee+Children' ELSE 'Employee' END AS expected_tier,
       billed_tier = expected_tier AS tier_ok
FROM f
