-- stream_abandoned_checkout_alerts: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH h AS (
  SELECT DISTINCT hit_id, visitor_id, member_id, occurred_at, page_type FROM site_hits),
c AS (SELECT * FROM h WHERE page_type = 'checkout')
SELECT c.hit_id, c.visitor_id, c.member_id, c.occurred_at AS checkout_at
FROM c
WHERE NOT EXISTS (
  SELECT 1 FROM h x
  WHERE x.visitor_id = c.visitor_id AND x.page_type IN ('confirmation', 'checkout')
    AND x.occurred_at > c.occurred_at AND x.occurred_at <= c.occurred_at + INTERVAL 30 MINUTE)
