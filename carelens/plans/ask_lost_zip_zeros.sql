-- Up to 20 (state, zip) pairs whose zip has 1 to 4 digits and a positive value.
SELECT DISTINCT state, zip_code FROM eligibility_raw
WHERE regexp_matches(zip_code, '^[0-9]{1,4}$') AND CAST(zip_code AS INTEGER) > 0
ORDER BY state NULLS LAST, zip_code NULLS LAST
LIMIT 20
