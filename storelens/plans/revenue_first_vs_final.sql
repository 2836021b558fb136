-- revenue_first_vs_final: the same result stated in DuckDB SQL over the raw tables (registered as views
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
early_receipts AS (
  SELECT DISTINCT receipt_id, store_id, currency, CAST(opened_at AS DATE) AS sale_date,
         CAST(opened_at AS DATE) + INTERVAL 30 HOUR AS cutoff
  FROM receipts WHERE status = 'completed' AND loaded_at <= CAST(opened_at AS DATE) + INTERVAL 30 HOUR),
early_lines AS (
  SELECT e.*, l.line_no, l.quantity, l.unit_price, l.discount_amount,
         CAST(round(l.quantity * l.unit_price - l.discount_amount, 2) AS DECIMAL(18,2)) AS local_value
  FROM receipt_lines l JOIN early_receipts e ON e.receipt_id = l.receipt_id AND l.loaded_at <= e.cutoff
  QUALIFY row_number() OVER (PARTITION BY l.receipt_id, l.line_no ORDER BY l.loaded_at DESC) = 1),
early AS (
  SELECT e.*, CAST(round(e.local_value * r.eur_per_unit, 2) AS DECIMAL(18,2)) AS eur_value
  FROM early_lines e ASOF LEFT JOIN rates r ON e.currency = r.currency AND e.sale_date >= r.rate_date),
final AS (
  SELECT s.store_id, s.sale_date, s.receipt_id, s.eur_value, e.eur_value AS first_value, e.receipt_id IS NOT NULL AS known,
         e.receipt_id IS NOT NULL AND (s.quantity, s.unit_price, l.discount_amount) <> (e.quantity, e.unit_price, e.discount_amount)
           AS corrected
  FROM sales s JOIN lines l USING (receipt_id, line_no) LEFT JOIN early e USING (receipt_id, line_no)),
days AS (
  SELECT store_id, sale_date, coalesce(sum(first_value), 0) AS f, coalesce(sum(eur_value), 0) AS e,
         count(DISTINCT receipt_id) - count(DISTINCT receipt_id) FILTER (WHERE known) AS late_receipts,
         count(*) FILTER (WHERE corrected) AS corrected_lines
  FROM final GROUP BY ALL)
SELECT store_id, sale_date, CAST(f AS DECIMAL(20,2)) AS first_eur, CAST(e AS DECIMAL(20,2)) AS final_eur,
       CAST(e - f AS DECIMAL(20,2)) AS change_eur, CASE WHEN e <> 0 THEN CAST(e - f AS DOUBLE) / CAST(e AS DOUBLE) END AS change_rate,
       late_receipts, corrected_lines
FROM days
