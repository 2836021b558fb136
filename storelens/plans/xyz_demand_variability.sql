-- xyz_demand_variability: the same result stated in DuckDB SQL over the raw tables (registered as views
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

, w AS (SELECT product_id, CAST(date_trunc('week', sale_date) AS DATE) AS wk, sum(quantity) AS u
        FROM sales WHERE product_id IS NOT NULL GROUP BY ALL),
span AS (SELECT product_id, min(wk) AS a, max(wk) AS b FROM w GROUP BY ALL),
cal AS (SELECT product_id, CAST(unnest(generate_series(a, b, INTERVAL 7 DAY)) AS DATE) AS wk
        FROM span),
f AS (SELECT c.product_id, c.wk, CAST(coalesce(w.u, 0) AS DOUBLE) AS u
      FROM cal c LEFT JOIN w USING (product_id, wk)),
s AS (SELECT product_id, count(*) AS weeks, avg(u) AS mean_units, stddev_pop(u) AS sd
      FROM f GROUP BY ALL),
c AS (SELECT *, CASE WHEN mean_units <= 0 THEN NULL ELSE sd / mean_units END AS cv FROM s)
SELECT product_id, weeks, mean_units, cv,
       CASE WHEN cv <= 0.5 THEN 'X' WHEN cv <= 1.0 THEN 'Y' ELSE 'Z' END AS xyz_class
FROM c
