-- checkout_funnel: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH h AS (SELECT DISTINCT hit_id, visitor_id, occurred_at AS t, page_type FROM site_hits),
s1 AS (SELECT visitor_id, min(t) AS start, min(t) AS t FROM h WHERE page_type = 'product'
       GROUP BY visitor_id),
s2 AS (SELECT s.visitor_id, s.start, min(h.t) AS t FROM s1 s JOIN h
         ON h.visitor_id = s.visitor_id AND h.page_type = 'cart' AND h.t > s.t
        AND h.t <= s.start + INTERVAL 7 DAY
       GROUP BY s.visitor_id, s.start),
s3 AS (SELECT s.visitor_id, s.start, min(h.t) AS t FROM s2 s JOIN h
         ON h.visitor_id = s.visitor_id AND h.page_type = 'checkout' AND h.t > s.t
        AND h.t <= s.start + INTERVAL 7 DAY
       GROUP BY s.visitor_id, s.start),
s4 AS (SELECT s.visitor_id, s.start, min(h.t) AS t FROM s3 s JOIN h
         ON h.visitor_id = s.visitor_id AND h.page_type = 'confirmation' AND h.t > s.t
        AND h.t <= s.start + INTERVAL 7 DAY
       GROUP BY s.visitor_id, s.start),
cnt AS (SELECT 1 AS step, count(*) AS visitors FROM s1
        UNION ALL SELECT 2, count(*) FROM s2
        UNION ALL SELECT 3, count(*) FROM s3
        UNION ALL SELECT 4, count(*) FROM s4),
steps AS (SELECT * FROM (VALUES (1, 'product'), (2, 'cart'), (3, 'checkout'), (4, 'confirmation'))
          AS v(step, page_type)),
j AS (SELECT s.step, s.page_type, c.visitors,
             first_value(c.visitors) OVER (ORDER BY s.step) AS v1,
             lag(c.visitors) OVER (ORDER BY s.step) AS vp
      FROM steps s JOIN cnt c USING (step))
SELECT CAST(step AS INTEGER) AS step, page_type, visitors,
       CASE WHEN v1 = 0 THEN NULL ELSE CAST(visitors AS DOUBLE) / v1 END AS share_of_start,
       CASE WHEN step = 1 THEN 1.0 WHEN vp = 0 THEN NULL ELSE CAST(visitors AS DOUBLE) / vp END
         AS share_of_previous
FROM j
