-- Continuous enrollment in 2025 from merged coverage spans: at most one gap, none over 45 days.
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
  SELECT member_id, MIN(s) AS span_start, MAX(e2) AS span_end FROM numbered GROUP BY member_id, span_no
), clipped AS (
  SELECT member_id, greatest(span_start, DATE '2025-01-01') AS s, least(span_end, DATE '2025-12-31') AS e
  FROM spans WHERE span_start <= DATE '2025-12-31' AND span_end >= DATE '2025-01-01'
), gaps AS (
  SELECT *, CASE WHEN LAG(e) OVER (PARTITION BY member_id ORDER BY s) IS NULL
                 THEN date_diff('day', DATE '2025-01-01', s)
                 ELSE date_diff('day', LAG(e) OVER (PARTITION BY member_id ORDER BY s), s) - 1 END AS gap_before
  FROM clipped
), per AS (
  SELECT member_id, SUM(date_diff('day', s, e) + 1) AS enrolled_days,
         COUNT(*) FILTER (WHERE gap_before > 0) AS inner_gaps,
         coalesce(MAX(gap_before) FILTER (WHERE gap_before > 0), 0) AS inner_max,
         date_diff('day', MAX(e), DATE '2025-12-31') AS tail
  FROM gaps GROUP BY member_id
), fin AS (
  SELECT member_id, 2025 AS measurement_year, CAST(enrolled_days AS INTEGER) AS enrolled_days,
         CAST(inner_gaps + CASE WHEN tail > 0 THEN 1 ELSE 0 END AS INTEGER) AS gap_count,
         CAST(greatest(inner_max, CASE WHEN tail > 0 THEN tail ELSE 0 END) AS INTEGER) AS longest_gap_days
  FROM per
)
SELECT *, gap_count <= 1 AND longest_gap_days <= 45 AS continuously_enrolled FROM fin
