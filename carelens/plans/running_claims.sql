-- Year-to-date claim lines with running, rolling and average paid (as_of 2026-03-25).
SELECT mem_id, claim_id, claim_date, service_type, allowed_amount, paid_amount,
       member_copay, provider_npi,
       SUM(paid_amount) OVER (PARTITION BY mem_id ORDER BY claim_date, claim_id, paid_amount NULLS FIRST, allowed_amount NULLS FIRST, member_copay NULLS FIRST, service_type NULLS FIRST, provider_npi NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_paid,
       SUM(paid_amount) OVER (PARTITION BY mem_id ORDER BY claim_date, claim_id, paid_amount NULLS FIRST, allowed_amount NULLS FIRST, member_copay NULLS FIRST, service_type NULLS FIRST, provider_npi NULLS FIRST
           ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS rolling_4_claim_paid,
       AVG(paid_amount) OVER (PARTITION BY mem_id ORDER BY claim_date, claim_id, paid_amount NULLS FIRST, allowed_amount NULLS FIRST, member_copay NULLS FIRST, service_type NULLS FIRST, provider_npi NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_paid_to_date,
       CAST(COUNT(*) OVER (PARTITION BY mem_id) + 1
            - ROW_NUMBER() OVER (PARTITION BY mem_id ORDER BY claim_date, claim_id, paid_amount NULLS FIRST, allowed_amount NULLS FIRST, member_copay NULLS FIRST, service_type NULLS FIRST, provider_npi NULLS FIRST)
            AS INTEGER) AS claim_seq
FROM medical_claims
WHERE claim_date >= DATE '2026-01-01'
