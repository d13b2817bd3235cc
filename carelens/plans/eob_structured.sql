-- One typed row per statement from the first page's 'Key: value' fields of its earliest delivery.
WITH d AS (
  SELECT filename, extracted_at, pages, ROW_NUMBER() OVER (PARTITION BY filename ORDER BY extracted_at, pages[1].text) AS k
  FROM parsed_documents WHERE len(pages) > 0
), l AS (
  SELECT filename, extracted_at,
         string_split(regexp_replace(coalesce(pages[1].text, ''), '^\s+|\s+$', '', 'g'), chr(10)) AS lines
  FROM d WHERE k = 1
), e AS (
  SELECT filename, i, lines[i] AS line FROM l, LATERAL (SELECT unnest(range(1, len(lines) + 1)) AS i) r
), kv AS (
  SELECT filename, i,
         regexp_replace(substr(line, 1, instr(line, ':') - 1), '^\s+|\s+$', '', 'g') AS key,
         regexp_replace(substr(line, instr(line, ':') + 1), '^\s+|\s+$', '', 'g') AS value
  FROM e WHERE instr(line, ':') > 0
), last AS (SELECT filename, key, arg_max(value, i) AS value FROM kv GROUP BY filename, key),
f AS (
  SELECT filename,
    max(CASE WHEN key = 'Member Name' THEN value END) AS member_name,
    max(CASE WHEN key = 'Member ID' THEN value END) AS member_id,
    max(CASE WHEN key = 'Claim Number' THEN value END) AS claim_number,
    max(CASE WHEN key = 'Date of Service' THEN value END) AS dos,
    max(CASE WHEN key = 'Provider' THEN value END) AS provider,
    max(CASE WHEN key = 'Billed Amount' THEN replace(replace(value, '$', ''), ',', '') END) AS billed,
    max(CASE WHEN key = 'Allowed Amount' THEN replace(replace(value, '$', ''), ',', '') END) AS allowed,
    max(CASE WHEN key = 'Plan Paid' THEN replace(replace(value, '$', ''), ',', '') END) AS paid,
    max(CASE WHEN key = 'You Owe' THEN replace(replace(value, '$', ''), ',', '') END) AS owe,
    max(CASE WHEN key = 'Plan Type' THEN value END) AS plan_type,
    max(CASE WHEN key = 'Group Number' THEN value END) AS group_number
  FROM last GROUP BY filename
)
SELECT l.filename AS source_file, l.extracted_at AS parsed_at, member_name, member_id, claim_number,
       CASE WHEN regexp_matches(dos, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(dos, '%Y-%m-%d') AS DATE) END AS date_of_service,
       provider,
       CASE WHEN regexp_matches(billed, '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$') THEN CAST(trim(billed) AS DOUBLE) END AS billed_amount,
       CASE WHEN regexp_matches(allowed, '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$') THEN CAST(trim(allowed) AS DOUBLE) END AS allowed_amount,
       CASE WHEN regexp_matches(paid, '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$') THEN CAST(trim(paid) AS DOUBLE) END AS plan_paid,
       CASE WHEN regexp_matches(owe, '^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$') THEN CAST(trim(owe) AS DOUBLE) END AS you_owe,
       plan_type, group_number
FROM l LEFT JOIN f ON l.filename = f.filename
