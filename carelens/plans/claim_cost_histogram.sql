-- Equal-width histograms of paid amount: 50 bins for normal claims, 20 for z-score outliers.
WITH s AS (SELECT AVG(paid_amount) AS m, STDDEV_POP(paid_amount) AS sd FROM medical_claims),
v AS (
  SELECT CASE WHEN sd <> 0 AND abs(paid_amount - m) / sd > 3 THEN 'outlier' ELSE 'normal' END AS series,
         paid_amount AS v
  FROM medical_claims, s WHERE paid_amount IS NOT NULL
), r AS (
  SELECT series, MIN(v) AS lo, MAX(v) AS hi, CASE WHEN series = 'outlier' THEN 20 ELSE 50 END AS nbins
  FROM v GROUP BY series
), w AS (
  SELECT *, CASE WHEN hi > lo THEN (hi - lo) / nbins ELSE 1.0 END AS width FROM r
), counted AS (
  SELECT v.series, LEAST(CAST(floor((v.v - w.lo) / w.width) AS INTEGER), w.nbins - 1) AS bin, COUNT(*) AS claims
  FROM v JOIN w ON v.series = w.series GROUP BY 1, 2
), bins AS (
  SELECT series, lo, width, CAST(unnest(range(0, nbins)) AS INTEGER) AS bin FROM w
)
SELECT b.series, b.bin, b.lo + b.bin * b.width AS bin_start, b.lo + (b.bin + 1) * b.width AS bin_end,
       CAST(coalesce(c.claims, 0) AS BIGINT) AS claims
FROM bins b LEFT JOIN counted c ON b.series = c.series AND b.bin = c.bin
