-- Share of hospital discharges followed by an office visit within 7 and 30 days (as_of 2026-03-25).
WITH stays AS (
  SELECT DISTINCT mem_id, admit_date, discharge_date FROM medical_claims
  WHERE claim_type = 'inpatient' AND discharge_date >= admit_date
), ends AS (  -- a discharge ends a merged stay when no other stay carries on from it
  SELECT DISTINCT mem_id, discharge_date AS d FROM stays s
  WHERE discharge_date <= DATE '2026-02-23' AND NOT EXISTS (
    SELECT 1 FROM stays o WHERE o.mem_id = s.mem_id AND o.admit_date <= s.discharge_date + 1 AND o.discharge_date > s.discharge_date)
), waits AS (
  SELECT e.mem_id, e.d, MIN(c.claim_date - e.d) AS wait
  FROM ends e LEFT JOIN medical_claims c
    ON c.mem_id = e.mem_id AND c.claim_date > e.d AND c.service_type IN ('Office Visit', 'Specialist Visit')
  GROUP BY e.mem_id, e.d
)
SELECT plan_type, CAST(date_trunc('month', d) AS DATE) AS discharge_month, COUNT(*) AS discharges,
       COUNT(*) FILTER (wait <= 7) AS followed_7, COUNT(*) FILTER (wait <= 30) AS followed_30,
       COUNT(*) FILTER (wait <= 7) / COUNT(*) * 100 AS rate_7_pct, COUNT(*) FILTER (wait <= 30) / COUNT(*) * 100 AS rate_30_pct
FROM waits LEFT JOIN {member_roster} r ON r.member_id = mem_id
GROUP BY plan_type, date_trunc('month', d)
