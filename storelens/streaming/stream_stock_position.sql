-- stream_stock_position: the same result stated in DuckDB SQL over the raw tables (registered as views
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
stock AS (
  SELECT store_id, product_id, snapshot_date, on_hand FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id, snapshot_date
                                 ORDER BY reported_at DESC) AS rn
    FROM stock_snapshots) WHERE rn = 1),
latest AS (
  SELECT * FROM stock QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date DESC) = 1),
moves AS (
  SELECT DISTINCT movement_id, store_id, product_id, quantity, CAST(moved_at AS DATE) AS d FROM stock_movements),
filled AS (
  SELECT l.*,
         CAST((SELECT coalesce(sum(quantity), 0) FROM moves m WHERE m.store_id = l.store_id
                 AND m.product_id = l.product_id AND m.d >= l.snapshot_date) AS BIGINT) AS moved,
         CAST((SELECT coalesce(sum(quantity), 0) FROM sales s WHERE s.store_id = l.store_id
                 AND s.product_id = l.product_id AND s.sale_date >= l.snapshot_date) AS DECIMAL(20,3)) AS sold
  FROM latest l)
SELECT store_id, product_id, snapshot_date AS count_date, on_hand AS counted, moved, sold, on_hand + moved - sold AS book_stock
FROM filled
