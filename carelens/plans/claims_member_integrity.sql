-- Claim lines whose member id has no eligibility record.
SELECT claim_id, mem_id, claim_date, received_at
FROM medical_claims c
WHERE NOT EXISTS (SELECT 1 FROM eligibility_raw e WHERE e.mem_id = c.mem_id)
