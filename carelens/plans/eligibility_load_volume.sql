-- Rows loaded per day with day-over-day change, volume band and freshness.
WITH d AS (
  SELECT CAST(loaded_at AS DATE) AS load_date, COUNT(*) AS row_count, MAX(loaded_at) AS last_at
  FROM eligibility_raw GROUP BY 1
), l AS (
  SELECT *, LAG(row_count) OVER (ORDER BY load_date) AS prev_row_count,
            LAG(last_at) OVER (ORDER BY load_date) AS prev_at
  FROM d
), c AS (
  SELECT *, ROUND((row_count - prev_row_count) * 100.0 / prev_row_count, 2) AS delta_pct,
            (epoch_us(last_at) - epoch_us(prev_at)) / 3600000000.0 AS hours_since_prev
  FROM l
)
SELECT load_date, CAST(row_count AS BIGINT) AS row_count, CAST(prev_row_count AS BIGINT) AS prev_row_count,
       delta_pct, delta_pct BETWEEN -10 AND 25 AS delta_ok, row_count BETWEEN 100 AND 10000000 AS count_ok,
       hours_since_prev, hours_since_prev <= 24 AS fresh
FROM c
