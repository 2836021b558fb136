-- running_revenue_ytd: the same result stated in DuckDB SQL over the raw tables (registered as views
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

, r AS (SELECT st.sales_region, CAST(date_trunc('month', s.sale_date) AS DATE) AS month,
               sum(s.eur_value) AS rev
        FROM sales s LEFT JOIN stores st USING (store_id) GROUP BY ALL),
regs AS (SELECT DISTINCT sales_region FROM r),
cal AS (SELECT sales_region, CAST(unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01',
                                                         INTERVAL 1 MONTH)) AS DATE) AS month
        FROM regs),
g AS (SELECT c.sales_region, c.month, CAST(coalesce(r.rev, 0) AS DECIMAL(20,2)) AS revenue_eur
      FROM cal c LEFT JOIN r
        ON c.sales_region IS NOT DISTINCT FROM r.sales_region AND c.month = r.month)
SELECT sales_region, month, revenue_eur,
       CAST(sum(revenue_eur) OVER (PARTITION BY sales_region, year(month) ORDER BY month)
            AS DECIMAL(20,2)) AS ytd_eur,
       CAST(avg(revenue_eur) OVER (PARTITION BY sales_region ORDER BY month
                                   ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS DOUBLE) AS avg_3m_eur
FROM g
