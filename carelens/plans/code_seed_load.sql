-- Typed diagnosis-code seed rows: good (5 fields), repaired (unquoted comma in the description) or rejected.
WITH l AS (
  SELECT line_no, line FROM code_seed_lines WHERE line_no > 1 AND line <> ''
), raw_fields AS (
  SELECT line_no, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS f0 FROM l
), f AS (
  SELECT line_no,
         list_transform(f0, lambda x: CASE WHEN regexp_matches(x, '^".*"$')
                                           THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
  FROM raw_fields
), s AS (
  SELECT line_no, f, len(f) AS n, f[len(f) - 1] AS w, f[len(f) - 2] AS hcc,
         CASE WHEN len(f) < 5 THEN 'rejected'
              WHEN NOT (f[len(f) - 1] = '' OR regexp_matches(f[len(f) - 1], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')) THEN 'rejected'
              WHEN len(f) = 5 THEN 'good' ELSE 'repaired' END AS status
  FROM f
)
SELECT line_no, status,
       CASE WHEN status <> 'rejected' THEN f[1] END AS icd10_code,
       CASE WHEN status <> 'rejected' THEN array_to_string(f[2:n - 3], ',') END AS description,
       CASE WHEN status <> 'rejected' AND hcc <> '' THEN hcc END AS hcc_code,
       CASE WHEN status <> 'rejected' AND w <> '' THEN TRY_CAST(w AS DOUBLE) END AS hcc_weight,
       CASE WHEN status <> 'rejected' THEN f[n] END AS category
FROM s
