-- New York rows with a blank zip code.
SELECT mem_id, first_name, last_name, source_file, line_no FROM eligibility_raw
WHERE state = 'NY' AND (zip_code IS NULL OR trim(zip_code) = '')
