-- Every past state of each member over the load days.
WITH stg AS (
  SELECT s.*, r.loaded_at, CAST(r.loaded_at AS DATE) AS load_day
  FROM {stg_eligibility_members} s JOIN eligibility_raw r ON r.source_file = s.source_file AND r.line_no = s.line_no
), states AS (
  SELECT d.day, s.*, ROW_NUMBER() OVER (PARTITION BY d.member_id, d.day
         ORDER BY coverage_effective_date DESC NULLS LAST, loaded_at DESC, line_no DESC, source_file DESC) AS rn
  FROM (SELECT DISTINCT member_id, load_day AS day FROM stg) d
  JOIN stg s ON s.member_id IS NOT DISTINCT FROM d.member_id AND s.load_day <= d.day
), compared AS (
  SELECT *, ROW_NUMBER() OVER w AS nth,
         list_filter([
           CASE WHEN address IS DISTINCT FROM LAG(address) OVER w THEN 'address' END,
           CASE WHEN city IS DISTINCT FROM LAG(city) OVER w THEN 'city' END,
           CASE WHEN coverage_effective_date IS DISTINCT FROM LAG(coverage_effective_date) OVER w THEN 'coverage_effective_date' END,
           CASE WHEN coverage_termination_date IS DISTINCT FROM LAG(coverage_termination_date) OVER w THEN 'coverage_termination_date' END,
           CASE WHEN date_of_birth IS DISTINCT FROM LAG(date_of_birth) OVER w THEN 'date_of_birth' END,
           CASE WHEN email IS DISTINCT FROM LAG(email) OVER w THEN 'email' END,
           CASE WHEN first_name IS DISTINCT FROM LAG(first_name) OVER w THEN 'first_name' END,
           CASE WHEN hsa_eligible IS DISTINCT FROM LAG(hsa_eligible) OVER w THEN 'hsa_eligible' END,
           CASE WHEN last_name IS DISTINCT FROM LAG(last_name) OVER w THEN 'last_name' END,
           CASE WHEN metal_level IS DISTINCT FROM LAG(metal_level) OVER w THEN 'metal_level' END,
           CASE WHEN phone IS DISTINCT FROM LAG(phone) OVER w THEN 'phone' END,
           CASE WHEN plan_type IS DISTINCT FROM LAG(plan_type) OVER w THEN 'plan_type' END,
           CASE WHEN relationship IS DISTINCT FROM LAG(relationship) OVER w THEN 'relationship' END,
           CASE WHEN state IS DISTINCT FROM LAG(state) OVER w THEN 'state' END,
           CASE WHEN zip_code IS DISTINCT FROM LAG(zip_code) OVER w THEN 'zip_code' END
         ], lambda x: x IS NOT NULL) AS differs
  FROM states WHERE rn = 1
  WINDOW w AS (PARTITION BY member_id ORDER BY day)
)
SELECT member_id, CAST(ROW_NUMBER() OVER v AS INTEGER) AS version, day AS valid_from, LEAD(day) OVER v - 1 AS valid_to,
       first_name, last_name, date_of_birth, email, phone, address, city, state, zip_code, coverage_effective_date, coverage_termination_date, relationship, plan_type, metal_level, hsa_eligible,
       CASE WHEN nth = 1 THEN [] ELSE differs END AS changed
FROM compared WHERE nth = 1 OR len(differs) > 0
WINDOW v AS (PARTITION BY member_id ORDER BY day)
