-- price_change_effect: the same result stated in DuckDB SQL over the raw tables (registered as views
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
sold AS (SELECT * FROM sales WHERE NOT is_return AND product_id IS NOT NULL AND quantity > 0),
prices AS (
  SELECT product_id, currency, sale_date, unit_price, sum(quantity) AS units FROM sold GROUP BY ALL),
daily AS (
  SELECT * FROM prices
  QUALIFY row_number() OVER (PARTITION BY product_id, currency, sale_date ORDER BY units DESC, unit_price) = 1),
changes AS (
  SELECT product_id, currency, sale_date AS change_date, unit_price AS new_price,
         lag(unit_price) OVER (PARTITION BY product_id, currency ORDER BY sale_date) AS old_price FROM daily),
effects AS (
  SELECT c.*,
         (SELECT coalesce(sum(quantity), 0) FROM sold s WHERE s.product_id = c.product_id AND s.currency = c.currency
            AND s.sale_date >= c.change_date - 28 AND s.sale_date < c.change_date) AS ub,
         (SELECT coalesce(sum(quantity), 0) FROM sold s WHERE s.product_id = c.product_id AND s.currency = c.currency
            AND s.sale_date >= c.change_date AND s.sale_date < c.change_date + 28) AS ua
  FROM changes c WHERE old_price <> new_price)
SELECT product_id, currency, change_date, old_price, new_price, CAST(ub AS DECIMAL(20,3)) AS units_before,
       CAST(ua AS DECIMAL(20,3)) AS units_after,
       CASE WHEN ub <> 0 THEN CAST(ua AS DOUBLE) / CAST(ub AS DOUBLE) - 1 END AS units_change,
       change_date - 28 >= (SELECT min(sale_date) FROM sold) AND change_date + 27 <= (SELECT max(sale_date) FROM sold) AS full_windows
FROM effects
