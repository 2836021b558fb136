-- promo_uplift: the same result stated in DuckDB SQL over the raw tables (registered as views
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

, r AS (SELECT product_id, CAST(date_trunc('week', sale_date) AS DATE) AS wk, quantity,
               nullif(upper(trim(promo_code)), '') AS promo
        FROM sales WHERE NOT is_return AND product_id IS NOT NULL),
p AS (SELECT promo, count(DISTINCT wk) AS promo_weeks, count(DISTINCT product_id) AS products,
             CAST(sum(quantity) AS DECIMAL(20,3)) AS promo_units
      FROM r WHERE promo IS NOT NULL GROUP BY promo),
offp AS (SELECT product_id, CAST(sum(quantity) AS DOUBLE) / count(DISTINCT wk) AS bw
         FROM r WHERE promo IS NULL GROUP BY product_id),
pp AS (SELECT DISTINCT promo, product_id FROM r WHERE promo IS NOT NULL),
b AS (SELECT pp.promo, coalesce(sum(offp.bw), 0) AS bwu
      FROM pp LEFT JOIN offp USING (product_id) GROUP BY pp.promo)
SELECT p.promo, p.promo_weeks, p.products, p.promo_units,
       CAST(b.bwu AS DOUBLE) AS base_weekly_units,
       CASE WHEN b.bwu = 0 THEN NULL
            ELSE (CAST(p.promo_units AS DOUBLE) / p.promo_weeks) / b.bwu - 1 END AS uplift
FROM p JOIN b USING (promo)
