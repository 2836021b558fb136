-- revenue_change_drivers: the same result stated in DuckDB SQL over the raw tables (registered as views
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
  FROM base b ASOF LEFT JOIN rates r ON b.currency = r.currency AND b.sale_date >= r.rate_date),
items AS (
  SELECT year(sale_date) AS y, category, coalesce(product_id, -1) AS p, currency, CAST(sum(quantity) AS DOUBLE) AS q,
         CAST(sum(local_value) AS DOUBLE) AS v, CAST(sum(eur_value) AS DOUBLE) AS e
  FROM sales WHERE eur_value IS NOT NULL GROUP BY ALL),
years AS (SELECT DISTINCT y FROM items WHERE y - 1 IN (SELECT y FROM items)),
pairs AS (
  SELECT coalesce(b.y, a.y + 1) AS year, coalesce(b.category, a.category) AS category, coalesce(a.e, 0) AS e0, coalesce(b.e, 0) AS e1,
         a.q AS q0, b.q AS q1, a.v AS v0, b.v AS v1,
         coalesce(a.q > 0 AND a.v > 0 AND a.e > 0 AND b.q > 0 AND b.v > 0 AND b.e > 0, false) AS m
  FROM items a FULL JOIN items b ON b.y = a.y + 1 AND b.p = a.p AND b.currency = a.currency),
sums AS (
  SELECT year, category, sum(e0) AS previous, sum(e1) AS revenue, coalesce(sum(e0) FILTER (WHERE m), 0) AS e,
         coalesce(sum(e0) FILTER (WHERE m) * sum(q1) FILTER (WHERE m) / sum(q0) FILTER (WHERE m), 0) AS scaled,
         coalesce(sum(q1 * e0 / q0) FILTER (WHERE m), 0) AS mixed,
         coalesce(sum((v1 - q1 * v0 / q0) * e0 / v0) FILTER (WHERE m), 0) AS price,
         coalesce(sum(e1 - v1 * e0 / v0) FILTER (WHERE m), 0) AS fx,
         coalesce(sum(e1) FILTER (WHERE NOT m), 0) AS new, -coalesce(sum(e0) FILTER (WHERE NOT m), 0) AS lost
  FROM pairs SEMI JOIN years ON years.y = pairs.year GROUP BY ALL)
SELECT year, category, CAST(previous AS DECIMAL(20,2)) AS previous_eur, CAST(revenue AS DECIMAL(20,2)) AS revenue_eur,
       CAST(scaled - e AS DECIMAL(20,2)) AS volume_eur, CAST(mixed - scaled AS DECIMAL(20,2)) AS mix_eur,
       CAST(price AS DECIMAL(20,2)) AS price_eur, CAST(fx AS DECIMAL(20,2)) AS fx_eur,
       CAST(new AS DECIMAL(20,2)) AS new_eur, CAST(lost AS DECIMAL(20,2)) AS lost_eur
FROM sums
