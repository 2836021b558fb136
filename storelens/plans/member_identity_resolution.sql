-- member_identity_resolution: the same result stated in DuckDB SQL over the raw tables (registered
-- as views under their table names); the tests compare the Spark job with it.
WITH m AS (
  SELECT member_id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS e,
         lower(trim(regexp_replace(nfc_normalize(display_name), '\s+', ' ', 'g'))) AS n
  FROM members),
p AS (
  SELECT member_id,
         CASE WHEN e IS NULL THEN member_id
              ELSE min(member_id) OVER (PARTITION BY e, n) END AS person_id
  FROM m)
SELECT member_id, person_id,
       CAST(count(*) OVER (PARTITION BY person_id) AS INTEGER) AS registrations,
       member_id = person_id AS is_primary
FROM p
