-- abc_product_classes: the same result stated in DuckDB SQL over the raw tables (registered as views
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

, p AS (SELECT product_id, CAST(sum(eur_value) AS DECIMAL(20,2)) AS revenue_eur
        FROM sales WHERE product_id IS NOT NULL GROUP BY ALL),
o AS (
  SELECT *,
         row_number() OVER w AS rank,
         sum(CASE WHEN revenue_eur > 0 THEN revenue_eur END)
           OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
         sum(CASE WHEN revenue_eur > 0 THEN revenue_eur END) OVER () AS total
  FROM p
  WINDOW w AS (ORDER BY coalesce(revenue_eur > 0, false) DESC, revenue_eur DESC NULLS LAST,
               product_id))
SELECT product_id, revenue_eur, rank,
       CAST(coalesce(before, 0) AS DOUBLE) / CAST(total AS DOUBLE) AS cum_share_before,
       CASE WHEN NOT coalesce(revenue_eur > 0, false) THEN 'C'
            WHEN CAST(coalesce(before, 0) AS DOUBLE) / CAST(total AS DOUBLE) < 0.8 THEN 'A'
            WHEN CAST(coalesce(before, 0) AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM o
