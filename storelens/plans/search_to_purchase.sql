-- search_to_purchase: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH h AS (
  SELECT DISTINCT hit_id, visitor_id, occurred_at, page_type,
         nullif(trim(regexp_replace(lower(strip_accents(search_query)), '\s+', ' ', 'g')), '') AS term
  FROM site_hits),
o AS (
  SELECT *, lag(occurred_at) OVER (PARTITION BY visitor_id ORDER BY occurred_at, hit_id) AS prev
  FROM h),
f AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR occurred_at > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY visitor_id ORDER BY occurred_at, hit_id ROWS UNBOUNDED PRECEDING) AS sno
  FROM o),
s AS (
  SELECT visitor_id, sno, term, count(*) AS n, min((occurred_at, hit_id)) AS at
  FROM f WHERE page_type = 'search' AND term IS NOT NULL GROUP BY ALL),
v AS (
  SELECT s.*, (SELECT min((f.occurred_at, f.hit_id)) FROM f WHERE f.visitor_id = s.visitor_id AND f.sno = s.sno
                 AND f.page_type = 'product' AND (f.occurred_at, f.hit_id) > s.at) AS seen FROM s),
b AS (
  SELECT v.*, EXISTS (SELECT 1 FROM f WHERE f.visitor_id = v.visitor_id AND f.sno = v.sno
                        AND f.page_type = 'confirmation' AND (f.occurred_at, f.hit_id) > v.seen) AS bought FROM v)
SELECT term AS search_term, CAST(sum(n) AS BIGINT) AS searches, count(*) AS sessions, count(seen) AS viewed,
       count(*) FILTER (WHERE bought) AS ordered, count(seen) / count(*) AS view_rate,
       count(*) FILTER (WHERE bought) / count(*) AS order_rate
FROM b GROUP BY term
