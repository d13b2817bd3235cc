-- Members whose claim count exceeds the mean plus 2.5 sample deviations across members.
WITH f AS (
  SELECT mem_id, CAST(COUNT(*) AS BIGINT) AS claim_count, SUM(paid_amount) AS total_paid
  FROM medical_claims GROUP BY mem_id
), t AS (SELECT AVG(claim_count) + 2.5 * STDDEV_SAMP(claim_count) AS threshold FROM f)
SELECT mem_id, claim_count, total_paid, threshold,
       CASE WHEN claim_count > threshold THEN 1 ELSE 0 END AS utilization_flag
FROM f, t
