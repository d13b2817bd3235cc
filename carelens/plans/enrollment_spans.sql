-- Continuous enrollment spans from merged coverage segments (as_of 2026-03-25).
WITH stg AS (
  SELECT mem_id AS member_id,
         CASE WHEN regexp_matches(effective_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(effective_date, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN regexp_matches(termination_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(termination_date, '%Y-%m-%d') AS DATE) END AS e
  FROM eligibility_raw
), seg AS (
  SELECT DISTINCT member_id, s, e, coalesce(e, DATE '9999-12-31') AS e2
  FROM stg WHERE s IS NOT NULL AND (e IS NULL OR e >= s)
), flagged AS (
  SELECT *, CASE WHEN MAX(e2) OVER (PARTITION BY member_id ORDER BY s, e2
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) IS NULL
                  OR s > MAX(e2) OVER (PARTITION BY member_id ORDER BY s, e2
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + 1
             THEN 1 ELSE 0 END AS new_span
  FROM seg
), numbered AS (
  SELECT *, SUM(new_span) OVER (PARTITION BY member_id ORDER BY s, e2
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS span_no
  FROM flagged
), spans AS (
  SELECT member_id, MIN(s) AS span_start,
         CASE WHEN MAX(e2) = DATE '9999-12-31' THEN NULL ELSE MAX(e2) END AS span_end,
         CAST(COUNT(*) AS BIGINT) AS coverage_segments
  FROM numbered GROUP BY member_id, span_no
)
SELECT member_id, span_start, span_end, coverage_segments,
       CAST(date_diff('day', span_start, coalesce(span_end, DATE '2026-03-25')) AS INTEGER) AS days_enrolled,
       CASE WHEN span_end < DATE '2026-03-25' THEN 'Terminated' ELSE 'Active' END AS status
FROM spans
