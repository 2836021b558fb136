-- inventory_turnover: the same result stated in DuckDB SQL over the raw tables (registered as views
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

, stock AS (
  SELECT store_id, product_id, snapshot_date, on_hand FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id, snapshot_date
                                 ORDER BY reported_at DESC) AS rn
    FROM stock_snapshots) WHERE rn = 1),
pairs AS (SELECT DISTINCT store_id, product_id FROM stock),
oh AS (SELECT year(snapshot_date) AS year, store_id, product_id,
              avg(CAST(greatest(on_hand, 0) AS DOUBLE)) AS a
       FROM stock GROUP BY ALL),
sold AS (SELECT year(s.sale_date) AS year, s.store_id, s.product_id, sum(s.quantity) AS u
         FROM sales s JOIN pairs p ON p.store_id = s.store_id AND p.product_id = s.product_id
         GROUP BY ALL),
j AS (SELECT coalesce(oh.year, sold.year) AS year, coalesce(oh.store_id, sold.store_id) AS store_id,
             coalesce(oh.product_id, sold.product_id) AS product_id, oh.a, sold.u
      FROM oh FULL JOIN sold
        ON oh.year = sold.year AND oh.store_id = sold.store_id AND oh.product_id = sold.product_id),
per AS (SELECT j.year, j.store_id, p.category, coalesce(sum(j.a), 0) AS avg_on_hand,
               CAST(coalesce(sum(j.u), 0) AS DECIMAL(20,3)) AS units_sold
        FROM j LEFT JOIN products p USING (product_id) GROUP BY ALL)
SELECT CAST(year AS INTEGER) AS year, store_id, category, avg_on_hand, units_sold,
       CASE WHEN avg_on_hand = 0 THEN NULL ELSE CAST(units_sold AS DOUBLE) / avg_on_hand END
         AS turnover
FROM per
