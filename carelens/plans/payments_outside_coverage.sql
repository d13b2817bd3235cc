-- Paid claim lines on days that no enrollment span of the member covers, with the nearest covered days.
WITH c AS (SELECT DISTINCT * FROM medical_claims WHERE paid_amount > 0),
s AS (SELECT * FROM {enrollment_spans})
SELECT claim_id, mem_id, claim_date, service_type, paid_amount, received_at,
       (SELECT MAX(span_end) FROM s WHERE member_id = mem_id AND span_end < claim_date) AS last_covered,
       (SELECT MIN(span_start) FROM s WHERE member_id = mem_id AND span_start > claim_date) AS next_covered
FROM c
WHERE NOT EXISTS (SELECT 1 FROM s WHERE member_id = mem_id AND claim_date BETWEEN span_start AND coalesce(span_end, DATE '9999-12-31'))
