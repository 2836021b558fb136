-- plan_vs_actual: the same result stated in DuckDB SQL over the raw tables (registered as views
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

, a AS (
  SELECT store_id, date_trunc('month', sale_date)::DATE AS month, category,
         CAST(sum(eur_value) AS DECIMAL(20,2)) AS actual_eur
  FROM sales WHERE category IS NOT NULL GROUP BY ALL),
t AS (SELECT DISTINCT store_id, month_start AS month, category, target_eur FROM store_targets)
SELECT COALESCE(a.store_id, t.store_id) AS store_id, COALESCE(a.month, t.month) AS month,
       COALESCE(a.category, t.category) AS category, t.target_eur,
       CAST(COALESCE(a.actual_eur, 0) AS DECIMAL(20,2)) AS actual_eur,
       CAST(COALESCE(a.actual_eur, 0) - t.target_eur AS DECIMAL(20,2)) AS variance_eur,
       CAST(COALESCE(a.actual_eur, 0) AS DOUBLE) / NULLIF(CAST(t.target_eur AS DOUBLE), 0)
         AS attainment
FROM a FULL OUTER JOIN t ON a.store_id = t.store_id AND a.month = t.month
                          AND a.category = t.category
