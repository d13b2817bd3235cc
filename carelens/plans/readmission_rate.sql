-- Thirty-day readmission rate by facility for this year's inpatient stays, worst 25 (as_of 2026-03-25).
WITH s AS (
  SELECT c.claim_id, c.mem_id, c.admit_date, c.discharge_date, c.paid_amount, p.facility_name, p.facility_state
  FROM medical_claims c JOIN providers p ON c.provider_npi = p.provider_npi
  WHERE c.claim_type = 'inpatient' AND c.admit_date >= DATE '2026-01-01'
), n AS (
  SELECT *,
    LEAD(admit_date) OVER w AS next_admit,
    LEAD(1) OVER w AS has_next
  FROM s
  WINDOW w AS (PARTITION BY mem_id ORDER BY admit_date, claim_id, discharge_date NULLS FIRST, paid_amount NULLS FIRST)
), f AS (
  SELECT *, CASE WHEN has_next = 1 AND date_diff('day', discharge_date, next_admit) <= 30 THEN 1 ELSE 0 END AS readmission
  FROM n
)
SELECT facility_name, facility_state, CAST(COUNT(*) AS BIGINT) AS total_discharges,
       CAST(SUM(readmission) AS BIGINT) AS readmissions,
       CAST(ROUND(CAST(SUM(readmission) * 100.0 / COUNT(*) AS DECIMAL(38,6)), 2) AS DOUBLE) AS readmission_rate_pct,
       CAST(ROUND(CAST(SUM(CAST(paid_amount AS DECIMAL(18,2))) / COUNT(paid_amount) AS DECIMAL(38,6)), 2) AS DOUBLE) AS avg_admission_cost,
       CAST(ROUND(CAST(SUM(CAST(CASE WHEN readmission = 1 THEN paid_amount END AS DECIMAL(18,2)))
                 / COUNT(CASE WHEN readmission = 1 THEN paid_amount END) AS DECIMAL(38,6)), 2) AS DOUBLE) AS avg_readmission_cost
FROM f GROUP BY facility_name, facility_state
HAVING COUNT(*) >= 10
ORDER BY readmission_rate_pct DESC, facility_name NULLS LAST, facility_state NULLS LAST
LIMIT 25
