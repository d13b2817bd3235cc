-- Claims, members and cost per beginning (three characters or more) of the diagnosis code.
WITH c AS (
  SELECT *, upper(regexp_replace(primary_diagnosis, '[\s.]', '', 'g')) AS code FROM (SELECT DISTINCT * FROM medical_claims)
), n AS (
  SELECT c.*, code[1:level] AS node FROM c, LATERAL (SELECT unnest(range(3, length(code) + 1)) AS level) l WHERE length(code) >= 3
)
SELECT node, CASE WHEN length(node) > 3 THEN node[1:length(node) - 1] END AS parent, COUNT(DISTINCT claim_id) AS claims,
       COUNT(DISTINCT mem_id) AS members, SUM(coalesce(paid_amount, 0)) AS paid,
       SUM(CASE WHEN code = node THEN coalesce(paid_amount, 0) ELSE 0 END) AS own_paid
FROM n GROUP BY node
