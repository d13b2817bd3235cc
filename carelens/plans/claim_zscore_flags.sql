-- Claim lines with |paid - mean| / population deviation, flagged above 3.
WITH s AS (SELECT AVG(paid_amount) AS m, STDDEV_POP(paid_amount) AS sd FROM medical_claims)
SELECT claim_id, mem_id, claim_date, paid_amount,
       CASE WHEN sd <> 0 THEN abs(paid_amount - m) / sd END AS z_score,
       CASE WHEN sd <> 0 AND abs(paid_amount - m) / sd > 3 THEN 1 ELSE 0 END AS z_flag
FROM medical_claims, s
