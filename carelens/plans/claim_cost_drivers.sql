-- Cost per member month of each service, split into use and price against a year before (as_of 2026-03-25).
WITH months AS (
  SELECT mem_id, month, employer_group, premium
  FROM (
    SELECT r.*, m.month, ROW_NUMBER() OVER (PARTITION BY mem_id, m.month
           ORDER BY coverage_effective_date DESC, loaded_at DESC, source_file DESC, line_no DESC) AS rn
    FROM (
      SELECT mem_id, s.coverage_effective_date, s.coverage_termination_date, r.loaded_at, r.source_file, r.line_no, r.employer_group,
             coalesce(TRY_CAST(replace(replace(monthly_premium, '$', ''), ',', '') AS DECIMAL(18, 2)), 0) AS premium
      FROM eligibility_raw r JOIN {stg_eligibility_members} s ON r.source_file = s.source_file AND r.line_no = s.line_no
    ) r
    JOIN (SELECT CAST(unnest(generate_series(DATE '1990-01-01', DATE '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month) m
      ON m.month >= date_trunc('month', coverage_effective_date)
     AND (coverage_termination_date IS NULL
          OR (m.month <= coverage_termination_date AND coverage_termination_date >= coverage_effective_date))
    WHERE mem_id <> ''
  ) WHERE rn = 1
), claims AS (
  SELECT DISTINCT *, CAST(date_trunc('month', claim_date) AS DATE) AS month FROM medical_claims
), rates AS (
  SELECT month AS claim_month, service_type, COUNT(DISTINCT claim_id) AS services,
         CAST(SUM(CAST(coalesce(paid_amount, 0) AS DECIMAL(18, 2))) AS DOUBLE) AS paid,
         (SELECT COUNT(*) FROM months m WHERE m.month = claims.month) AS member_months
  FROM claims WHERE (mem_id, month) IN (SELECT (mem_id, month) FROM months)
  GROUP BY month, service_type
), r AS (
  SELECT *, services / member_months * 12000 AS per_1000, paid / services AS cost_per_service, paid / member_months AS paid_pmpm FROM rates
)
SELECT r.*, p.paid_pmpm AS prior_pmpm,
       (r.per_1000 - p.per_1000) / 12000 * p.cost_per_service AS use_effect,
       (r.cost_per_service - p.cost_per_service) * r.per_1000 / 12000 AS price_effect
FROM r LEFT JOIN r p ON p.claim_month = r.claim_month - INTERVAL 12 MONTH AND p.service_type IS NOT DISTINCT FROM r.service_type
