-- bounce_rate_by_landing: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH h AS (
  SELECT DISTINCT hit_id, visitor_id, occurred_at, page_type, device FROM site_hits),
o AS (
  SELECT *, lag(occurred_at) OVER (PARTITION BY visitor_id ORDER BY occurred_at, hit_id) AS prev
  FROM h),
f AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR occurred_at > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY visitor_id ORDER BY occurred_at, hit_id ROWS UNBOUNDED PRECEDING)
              AS sno
  FROM o),
s AS (
  SELECT visitor_id, sno, min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
         count(*) AS hits,
         first(page_type ORDER BY occurred_at, hit_id) AS landing_page,
         first(device ORDER BY occurred_at, hit_id) AS device,
         bool_or(page_type = 'confirmation') AS converted,
         bool_or(page_type IN ('cart', 'checkout')) AS has_cart,
         bool_or(page_type = 'checkout') AS has_checkout
  FROM f GROUP BY visitor_id, sno)
SELECT landing_page, device, count(*) AS sessions, count(*) FILTER (WHERE hits = 1) AS bounces,
       CAST(count(*) FILTER (WHERE hits = 1) AS DOUBLE) / count(*) AS bounce_rate,
       avg(date_diff('microsecond', started_at, ended_at) / 1e6) AS avg_duration_s
FROM s GROUP BY landing_page, device
