-- last_touch_attribution: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY loaded_at DESC) AS rn
    FROM receipt_lines) WHERE rn = 1),
heads AS (
  SELECT DISTINCT receipt_id, store_id, channel, member_id, currency, opened_at,
         lower(trim(payment_method)) AS payment_method
  FROM receipts WHERE status = 'completed'),
rates AS (
  SELECT rate_date, currency, eur_per_unit FROM (
    SELECT *, row_number() OVER (PARTITION BY rate_date, currency ORDER BY published_at DESC) AS rn
    FROM fx_rates) WHERE rn = 1),
base AS (
  SELECT l.receipt_id, l.line_no, CAST(h.opened_at AS DATE) AS sale_date, h.opened_at, h.store_id,
         h.channel, h.member_id, l.product_id, p.category, l.quantity, l.is_return, l.promo_code,
         h.currency, CAST(round(l.quantity * l.unit_price - l.discount_amount, 2) AS DECIMAL(18,2))
           AS local_value,
         l.unit_price, p.unit_cost, h.payment_method
  FROM lines l JOIN heads h USING (receipt_id) LEFT JOIN products p USING (product_id)),
sales AS (
  SELECT b.*, CAST(round(b.local_value * r.eur_per_unit, 2) AS DECIMAL(18,2)) AS eur_value,
         r.rate_date
  FROM base b ASOF LEFT JOIN rates r ON b.currency = r.currency AND b.sale_date >= r.rate_date)

, orders AS (SELECT receipt_id, sale_date, sum(eur_value) AS rev
             FROM sales WHERE channel = 'online' GROUP BY receipt_id, sale_date),
h AS (SELECT DISTINCT hit_id, visitor_id, occurred_at, page_type, nullif(trim(regexp_replace(lower(strip_accents(utm_source)), '\s+', ' ', 'g')), '') AS source,
             receipt_id
      FROM site_hits),
conf AS (SELECT receipt_id, arg_min(visitor_id, (occurred_at, hit_id)) AS visitor_id,
                min(occurred_at) AS t
         FROM h WHERE page_type = 'confirmation' AND receipt_id IS NOT NULL GROUP BY receipt_id),
src AS (SELECT c.receipt_id, arg_max(h.source, (h.occurred_at, h.hit_id)) AS source
        FROM conf c JOIN h
          ON h.visitor_id = c.visitor_id AND h.source IS NOT NULL
         AND h.occurred_at <= c.t AND h.occurred_at >= c.t - INTERVAL 30 DAY
        GROUP BY c.receipt_id)
SELECT CAST(date_trunc('month', o.sale_date) AS DATE) AS month_start,
       CASE WHEN c.receipt_id IS NULL THEN 'unattributed' ELSE coalesce(s.source, 'direct') END
         AS source,
       count(*) AS orders, CAST(coalesce(sum(o.rev), 0) AS DECIMAL(18,2)) AS revenue_eur
FROM orders o LEFT JOIN conf c USING (receipt_id) LEFT JOIN src s USING (receipt_id)
GROUP BY ALL
