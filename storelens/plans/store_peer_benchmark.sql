-- store_peer_benchmark: the same result stated in DuckDB SQL over the raw tables (registered as views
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
monthly AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, store_id,
         CAST(sum(eur_value) AS DOUBLE) AS revenue_eur, CAST(count(DISTINCT receipt_id) AS DOUBLE) AS receipts,
         CAST(count(DISTINCT member_id) AS DOUBLE) AS members, CAST(sum(quantity) AS DOUBLE) AS units,
         CAST(count(*) FILTER (WHERE is_return) AS DOUBLE) AS return_lines,
         CAST(CAST(CAST(sign(CAST((sum(eur_value)) * 100 AS HUGEINT)) * ((2 * abs(CAST((sum(eur_value)) * 100 AS HUGEINT)) + (count(DISTINCT receipt_id))) // (2 * (count(DISTINCT receipt_id)))) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2)) AS DOUBLE) AS avg_basket_eur
  FROM sales GROUP BY ALL),
kpis AS (
  SELECT * FROM (SELECT m.*, format, sales_region FROM monthly m JOIN stores USING (store_id))
  UNPIVOT INCLUDE NULLS (value FOR kpi IN (revenue_eur, receipts, members, units, return_lines, avg_basket_eur))),
peers AS (
  SELECT month_start, format, sales_region, kpi, count(value) AS n, avg(value) AS m, stddev_samp(value) AS s,
         min(value) < max(value) AS differ
  FROM kpis GROUP BY ALL)
SELECT k.month_start, store_id, k.kpi, value, n AS peers, m AS peer_mean, CASE WHEN differ THEN (value - m) / s END AS z_score
FROM kpis k JOIN peers p ON k.month_start = p.month_start AND k.format = p.format AND k.kpi = p.kpi
 AND k.sales_region IS NOT DISTINCT FROM p.sales_region
