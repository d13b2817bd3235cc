-- Claim lines outside the interquartile fences Q1 - 1.5 IQR and Q3 + 1.5 IQR.
WITH q AS (
  SELECT quantile_cont(paid_amount, 0.25) AS q1, quantile_cont(paid_amount, 0.75) AS q3 FROM medical_claims
), b AS (SELECT q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q)
SELECT claim_id, mem_id, paid_amount, lower_bound, upper_bound,
       CASE WHEN paid_amount < lower_bound OR paid_amount > upper_bound THEN 1 ELSE 0 END AS iqr_flag
FROM medical_claims, b
