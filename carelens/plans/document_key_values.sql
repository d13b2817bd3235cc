-- 'Key: value' fields of the first page of each file's earliest delivery; the last repeated key wins.
WITH d AS (
  SELECT filename, pages, ROW_NUMBER() OVER (PARTITION BY filename ORDER BY extracted_at, pages[1].text) AS k
  FROM parsed_documents WHERE len(pages) > 0
), l AS (
  SELECT filename, string_split(regexp_replace(coalesce(pages[1].text, ''), '^\s+|\s+$', '', 'g'), chr(10)) AS lines
  FROM d WHERE k = 1
), e AS (
  SELECT filename, i, lines[i] AS line FROM l, LATERAL (SELECT unnest(range(1, len(lines) + 1)) AS i) r
), kv AS (
  SELECT filename, i,
         regexp_replace(substr(line, 1, instr(line, ':') - 1), '^\s+|\s+$', '', 'g') AS key,
         regexp_replace(substr(line, instr(line, ':') + 1), '^\s+|\s+$', '', 'g') AS value
  FROM e WHERE instr(line, ':') > 0
)
SELECT filename, key, arg_max(value, i) AS value FROM kv GROUP BY filename, key
