-- traffic_by_source_week: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH h AS (
  SELECT DISTINCT hit_id, visitor_id, member_id, occurred_at, page_type,
         nullif(trim(regexp_replace(lower(strip_accents(utm_source)), '\s+', ' ', 'g')), '') AS source, device
  FROM site_hits),
o AS (
  SELECT *, lag(occurred_at) OVER (PARTITION BY visitor_id ORDER BY occurred_at, hit_id) AS prev
  FROM h),
f AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR occurred_at > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
              OVER (PARTITION BY visitor_id ORDER BY occurred_at, hit_id ROWS UNBOUNDED PRECEDING)
              AS sno
  FROM o),
s AS (
  SELECT visitor_id, CAST(sno AS INTEGER) AS session_no, min(occurred_at) AS started_at,
         max(occurred_at) AS ended_at, count(*) AS hits,
         first(page_type ORDER BY occurred_at, hit_id) AS landing_page,
         first(source ORDER BY occurred_at, hit_id) AS source,
         first(device ORDER BY occurred_at, hit_id) AS device,
         last(member_id ORDER BY occurred_at, hit_id) FILTER (WHERE member_id IS NOT NULL)
           AS member_id,
         bool_or(page_type = 'confirmation') AS converted
  FROM f GROUP BY visitor_id, sno)
SELECT CAST(date_trunc('week', started_at) AS DATE) AS week_start,
       coalesce(source, 'direct') AS source, count(*) AS sessions,
       count(DISTINCT visitor_id) AS visitors,
       count(*) FILTER (WHERE converted) AS converted_sessions,
       CAST(count(*) FILTER (WHERE converted) AS DOUBLE) / count(*) AS conversion_rate,
       avg(CAST(hits AS DOUBLE)) AS avg_hits
FROM s GROUP BY ALL
