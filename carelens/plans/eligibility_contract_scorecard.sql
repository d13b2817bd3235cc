-- Contract checks per delivered eligibility file (as_of 2026-03-25).
WITH checks AS (
  SELECT r.source_file, unnest([
    {'kind': 'filled', 'item': 'mem_id', 'minimum': 100.0::DOUBLE, 'fatal': true, 'ok': coalesce(r.mem_id <> '', false)},
    {'kind': 'filled', 'item': 'dob', 'minimum': 99.5::DOUBLE, 'fatal': false, 'ok': coalesce(dob <> '', false)},
    {'kind': 'filled', 'item': 'email', 'minimum': 95.0::DOUBLE, 'fatal': false, 'ok': coalesce(email <> '', false)},
    {'kind': 'filled', 'item': 'phone', 'minimum': 90.0::DOUBLE, 'fatal': false, 'ok': coalesce(phone <> '', false)},
    {'kind': 'filled', 'item': 'zip_code', 'minimum': 99.0::DOUBLE, 'fatal': false, 'ok': coalesce(zip_code <> '', false)},
    {'kind': 'filled', 'item': 'first_name', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(first_name <> '', false)},
    {'kind': 'filled', 'item': 'last_name', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(last_name <> '', false)},
    {'kind': 'filled', 'item': 'state', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(state <> '', false)},
    {'kind': 'filled', 'item': 'effective_date', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(effective_date <> '', false)},
    {'kind': 'filled', 'item': 'termination_date', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(termination_date <> '', false)},
    {'kind': 'filled', 'item': 'covered_relation', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(covered_relation <> '', false)},
    {'kind': 'filled', 'item': 'plan_type', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(plan_type <> '', false)},
    {'kind': 'filled', 'item': 'metal_level', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(metal_level <> '', false)},
    {'kind': 'filled', 'item': 'coverage_tier', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(coverage_tier <> '', false)},
    {'kind': 'filled', 'item': 'monthly_premium', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(monthly_premium <> '', false)},
    {'kind': 'type', 'item': 'dob', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(dob IS NULL OR dob = '' OR (regexp_matches(dob, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(dob, '%Y-%m-%d') IS NOT NULL), false)},
    {'kind': 'type', 'item': 'effective_date', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(effective_date IS NULL OR effective_date = '' OR (regexp_matches(effective_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(effective_date, '%Y-%m-%d') IS NOT NULL), false)},
    {'kind': 'type', 'item': 'monthly_premium', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(monthly_premium IS NULL OR monthly_premium = '' OR regexp_matches(monthly_premium, '^[0-9]{1,8}([.][0-9]{1,2})?$'), false)},
    {'kind': 'rule', 'item': 'child_age', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(NOT list_contains(failed, 'child_age'), false)},
    {'kind': 'rule', 'item': 'dob_invalid', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(NOT list_contains(failed, 'dob_invalid'), false)},
    {'kind': 'rule', 'item': 'effective_invalid', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(NOT list_contains(failed, 'effective_invalid'), false)},
    {'kind': 'rule', 'item': 'mem_id_duplicate', 'minimum': 100.0::DOUBLE, 'fatal': true, 'ok': coalesce(NOT list_contains(failed, 'mem_id_duplicate'), false)},
    {'kind': 'rule', 'item': 'mem_id_missing', 'minimum': 100.0::DOUBLE, 'fatal': true, 'ok': coalesce(NOT list_contains(failed, 'mem_id_missing'), false)},
    {'kind': 'rule', 'item': 'subscriber_missing', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(NOT list_contains(failed, 'subscriber_missing'), false)},
    {'kind': 'rule', 'item': 'termination_invalid', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(NOT list_contains(failed, 'termination_invalid'), false)},
    {'kind': 'rule', 'item': 'value_set', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(NOT list_contains(failed, 'value_set'), false)},
    {'kind': 'rule', 'item': 'zip_format', 'minimum': 100.0::DOUBLE, 'fatal': false, 'ok': coalesce(NOT list_contains(failed, 'zip_format'), false)}
  ]) AS c
  FROM eligibility_raw r JOIN {eligibility_contract_gate} g ON r.source_file = g.source_file AND r.line_no = g.line_no
)
SELECT source_file, c.kind AS kind, c.item AS item, COUNT(*) AS rows, COUNT(*) FILTER (c.ok) AS passed,
       COUNT(*) FILTER (c.ok) / COUNT(*) * 100 AS pct_ok, c.minimum AS minimum, c.fatal AS fatal,
       COUNT(*) FILTER (c.ok) * 100 >= c.minimum * COUNT(*) AS met
FROM checks GROUP BY source_file, c.kind, c.item, c.minimum, c.fatal
