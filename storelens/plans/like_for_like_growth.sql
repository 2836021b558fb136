-- like_for_like_growth: the same result stated in DuckDB SQL over the raw tables (registered as views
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

, yrs AS (SELECT unnest([2024, 2025]) AS year),
comp AS (
  SELECT y.year, s.store_id, s.sales_region
  FROM yrs y JOIN stores s
    ON s.opened_on <= make_date(y.year - 1, 1, 1)
   AND (s.closed_on IS NULL OR s.closed_on > make_date(y.year, 12, 31))),
rev AS (SELECT store_id, year(sale_date) AS year, sum(eur_value) AS rev FROM sales GROUP BY ALL),
agg AS (
  SELECT c.year, c.sales_region, count(*) AS comparable_stores,
         coalesce(sum(p.rev), 0) AS prev, coalesce(sum(r.rev), 0) AS cur
  FROM comp c
  LEFT JOIN rev r ON r.store_id = c.store_id AND r.year = c.year
  LEFT JOIN rev p ON p.store_id = c.store_id AND p.year = c.year - 1
  GROUP BY c.year, c.sales_region)
SELECT CAST(year AS INTEGER) AS year, sales_region, comparable_stores,
       CAST(prev AS DECIMAL(20,2)) AS revenue_prev_eur, CAST(cur AS DECIMAL(20,2)) AS revenue_eur,
       CASE WHEN prev = 0 THEN NULL ELSE CAST(cur AS DOUBLE) / CAST(prev AS DOUBLE) - 1 END AS growth
FROM agg
