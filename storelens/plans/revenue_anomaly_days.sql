-- revenue_anomaly_days: the same result stated in DuckDB SQL over the raw tables (registered as views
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

, d AS (SELECT store_id, sale_date AS day, CAST(sum(eur_value) AS DECIMAL(20,2)) AS rev
        FROM sales GROUP BY ALL),
span AS (SELECT store_id, min(day) AS a, max(day) AS b FROM d GROUP BY ALL),
cal AS (SELECT store_id, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day
        FROM span),
filled AS (
  SELECT c.store_id, c.day,
         CASE WHEN d.day IS NULL THEN CAST(0 AS DECIMAL(20,2)) ELSE d.rev END AS rev
  FROM cal c LEFT JOIN d USING (store_id, day)),
scored_base AS (
  SELECT store_id, day, rev,
         row_number() OVER (PARTITION BY store_id ORDER BY day) AS rn,
         avg(rev) OVER w28 AS bm, stddev_samp(rev) OVER w28 AS bs
  FROM filled
  WINDOW w28 AS (PARTITION BY store_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)),
scored AS (
  SELECT *, CASE WHEN bs = 0 THEN NULL ELSE (CAST(rev AS DOUBLE) - bm) / bs END AS z
  FROM scored_base WHERE rn > 28)
SELECT store_id, day, rev AS revenue_eur, CAST(bm AS DOUBLE) AS base_mean,
       CAST(bs AS DOUBLE) AS base_std, z, CASE WHEN z > 0 THEN 'high' ELSE 'low' END AS direction
FROM scored WHERE abs(z) > 3
