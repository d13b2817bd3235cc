-- Paid claims by service month and months of reporting lag, with cumulative paid and completion share.
WITH c AS (
  SELECT CAST(date_trunc('month', claim_date) AS DATE) AS service_month,
         CAST((year(CAST(received_at AS DATE)) * 12 + month(CAST(received_at AS DATE)))
              - (year(claim_date) * 12 + month(claim_date)) AS INTEGER) AS lag_months,
         CAST(paid_amount AS DECIMAL(18,2)) AS paid
  FROM medical_claims
), g AS (
  SELECT service_month, lag_months, CAST(COUNT(*) AS BIGINT) AS claim_lines, coalesce(SUM(paid), 0) AS paid
  FROM c GROUP BY service_month, lag_months
), w AS (
  SELECT *, SUM(paid) OVER (PARTITION BY service_month ORDER BY lag_months
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
            SUM(paid) OVER (PARTITION BY service_month) AS total
  FROM g
)
SELECT service_month, lag_months, claim_lines, CAST(paid AS DOUBLE) AS paid, CAST(cum AS DOUBLE) AS cumulative_paid,
       CAST(CASE WHEN total <> 0 THEN ROUND(CAST(cum * 100 / total AS DECIMAL(38,6)), 2) END AS DOUBLE) AS completion_pct
FROM w
