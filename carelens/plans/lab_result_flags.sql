-- Typed lab results with HIGH/LOW/NORMAL flags from the lab pages of each file's earliest delivery.
WITH d AS (
  SELECT filename, pages, ROW_NUMBER() OVER (PARTITION BY filename ORDER BY extracted_at) AS k
  FROM parsed_documents WHERE pages IS NOT NULL
), p AS (SELECT filename, unnest(pages) AS pg FROM d WHERE k = 1),
l AS (
  SELECT filename, pg.page_number AS page_number, string_split(coalesce(pg.text, ''), chr(10)) AS lines FROM p
), lab AS (
  SELECT * FROM l WHERE regexp_replace(lines[1], '^\s+|\s+$', '', 'g') = 'Lab Results'
), e AS (
  SELECT filename, page_number, lines[i] AS line
  FROM lab, LATERAL (SELECT unnest(range(2, len(lines) + 1)) AS i) r
), t AS (
  SELECT filename, page_number,
         list_filter(string_split(regexp_replace(line, '^\s+|\s+$', '', 'g'), ' '), lambda x: x <> '') AS tok
  FROM e WHERE NOT starts_with(line, 'Test ')
), i AS (
  SELECT *, list_position(list_transform(tok, lambda x: regexp_matches(x, '^-?[0-9]+(\.[0-9]+)?$')), true) AS idx
  FROM t
), f AS (
  SELECT filename, page_number,
         array_to_string(tok[1:idx - 1], ' ') AS test,
         CAST(tok[idx] AS DOUBLE) AS value,
         CASE WHEN len(tok) - idx - 1 > 0 THEN array_to_string(tok[idx + 1:len(tok) - 1], ' ') ELSE '' END AS unit,
         tok[len(tok)] AS range_text
  FROM i WHERE idx IS NOT NULL AND idx > 0
), r AS (
  SELECT *,
         CASE WHEN regexp_matches(range_text, '^-?[0-9.]+-[0-9.]+$')
              THEN TRY_CAST(regexp_extract(range_text, '^(-?[0-9.]+)-', 1) AS DOUBLE) END AS low,
         CASE WHEN regexp_matches(range_text, '^-?[0-9.]+-[0-9.]+$')
              THEN TRY_CAST(regexp_extract(range_text, '-([0-9.]+)$', 1) AS DOUBLE)
              WHEN regexp_matches(range_text, '^<[0-9.]+$')
              THEN TRY_CAST(regexp_extract(range_text, '^<([0-9.]+)$', 1) AS DOUBLE) END AS high
  FROM f
)
SELECT filename, page_number, test, value, unit, range_text, low, high,
       CASE WHEN value > high THEN 'HIGH' WHEN low IS NOT NULL AND value < low THEN 'LOW' ELSE 'NORMAL' END AS flag
FROM r
