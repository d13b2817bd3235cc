-- Claim lines delivered more than once as identical copies.
SELECT claim_id, mem_id, claim_date, paid_amount, received_at, CAST(COUNT(*) AS BIGINT) AS copies
FROM medical_claims
GROUP BY claim_id, mem_id, claim_date, claim_type, service_type, specialty, cpt_code, place_of_service,
         allowed_amount, paid_amount, member_copay, provider_npi, admit_date, discharge_date,
         primary_diagnosis, drg_code, received_at
HAVING COUNT(*) > 1
