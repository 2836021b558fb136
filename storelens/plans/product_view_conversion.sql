-- product_view_conversion: the same result stated in DuckDB SQL over the raw tables (registered as views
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

, h AS (SELECT DISTINCT hit_id, visitor_id, page_type, product_id
        FROM site_hits WHERE product_id IS NOT NULL),
hv AS (SELECT product_id, count(*) FILTER (WHERE page_type = 'product') AS views,
              count(DISTINCT visitor_id) FILTER (WHERE page_type = 'product') AS viewers,
              count(*) FILTER (WHERE page_type = 'cart') AS cart_adds
       FROM h GROUP BY product_id),
so AS (SELECT product_id, sum(quantity) AS u
       FROM sales WHERE channel = 'online' AND product_id IS NOT NULL GROUP BY product_id),
j AS (SELECT coalesce(hv.product_id, so.product_id) AS product_id,
             coalesce(hv.views, 0) AS views, coalesce(hv.viewers, 0) AS viewers,
             coalesce(hv.cart_adds, 0) AS cart_adds,
             CAST(coalesce(so.u, 0) AS DECIMAL(20,3)) AS units_online
      FROM hv FULL JOIN so ON hv.product_id = so.product_id)
SELECT product_id, views, viewers, cart_adds, units_online,
       CASE WHEN views = 0 THEN NULL ELSE CAST(cart_adds AS DOUBLE) / views END AS view_to_cart,
       CASE WHEN views = 0 THEN NULL ELSE CAST(units_online AS DOUBLE) / views END AS units_per_view
FROM j WHERE views > 0 OR cart_adds > 0 OR units_online <> 0
