-- Per-member claim features: total, count, mean and sample deviation of paid, mean copay ratio.
SELECT mem_id, SUM(paid_amount) AS total_paid, CAST(COUNT(*) AS BIGINT) AS claim_count,
       AVG(paid_amount) AS avg_paid, coalesce(STDDEV_SAMP(paid_amount), 0) AS std_paid,
       AVG(CASE WHEN allowed_amount IS NOT NULL AND member_copay IS NOT NULL AND allowed_amount <> 0
                THEN member_copay / allowed_amount END) AS avg_copay_ratio
FROM medical_claims GROUP BY mem_id
