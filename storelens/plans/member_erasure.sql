-- member_erasure: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH e AS (
  SELECT member_id, min(changed_at) AS erased_at
  FROM member_updates
  WHERE op = 'erase' AND member_id IN (SELECT member_id FROM members)
  GROUP BY member_id),
r AS (SELECT member_id, count(DISTINCT receipt_id) AS n FROM receipts
      WHERE member_id IN (SELECT member_id FROM e) GROUP BY member_id),
h AS (SELECT member_id, count(DISTINCT hit_id) AS n FROM site_hits
      WHERE member_id IN (SELECT member_id FROM e) GROUP BY member_id),
f AS (SELECT member_id, count(DISTINCT response_id) AS n,
             count(DISTINCT response_id) FILTER (WHERE comment IS NOT NULL) AS c
      FROM feedback WHERE member_id IN (SELECT member_id FROM e) GROUP BY member_id)
SELECT e.member_id, e.erased_at, coalesce(r.n, 0) AS receipts_unlinked,
       coalesce(h.n, 0) AS hits_unlinked, coalesce(f.n, 0) AS feedback_unlinked,
       coalesce(f.c, 0) AS comments_cleared
FROM e LEFT JOIN r USING (member_id) LEFT JOIN h USING (member_id) LEFT JOIN f USING (member_id)
