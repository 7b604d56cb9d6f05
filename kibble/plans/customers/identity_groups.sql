-- Customer rows grouped transitively by shared email (case and surrounding spaces ignored)
-- or shared first name, last name and non-NULL postal code; person_id is the smallest id.
WITH RECURSIVE keys AS (
  SELECT id, 'email|' || lower(trim(email, ' ')) AS k FROM wh_customer WHERE email IS NOT NULL
  UNION ALL
  SELECT id, 'name|' || to_json([first_name, last_name, postal_code]) FROM wh_customer
  WHERE postal_code IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
),
links AS (
  SELECT DISTINCT a.id AS src, b.id AS dst FROM keys a JOIN keys b ON a.k = b.k
),
reach(id, r) AS (
  SELECT id, id FROM wh_customer
  UNION
  SELECT reach.id, links.dst FROM reach JOIN links ON links.src = reach.r
),
person AS (SELECT id, min(r) AS person_id FROM reach GROUP BY id)
SELECT CAST(id AS BIGINT) AS customer_id, CAST(person_id AS BIGINT) AS person_id,
       count(*) OVER (PARTITION BY person_id) AS person_rows
FROM person
