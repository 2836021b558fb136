-- stockout_lost_sales: the same result stated in DuckDB SQL over the raw tables (registered as views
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
days AS (
  SELECT store_id, product_id, on_hand <= 0 AS out,
         unnest(generate_series(snapshot_date, nxt - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d
  FROM (SELECT *, lead(snapshot_date) OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date) AS nxt
        FROM stock) WHERE nxt IS NOT NULL),
sold AS (
  SELECT store_id, product_id, sale_date, sum(quantity) AS units, sum(eur_value) AS eur,
         sum(quantity) FILTER (WHERE eur_value IS NOT NULL) AS eur_units
  FROM sales GROUP BY ALL),
per AS (
  SELECT d.store_id, d.product_id, count(*) FILTER (WHERE out) AS out_days, count(*) FILTER (WHERE NOT out) AS in_days,
         coalesce(sum(units) FILTER (WHERE out), 0) AS uo, coalesce(sum(units) FILTER (WHERE NOT out), 0) AS ui,
         sum(eur) FILTER (WHERE NOT out) AS eur, sum(eur_units) FILTER (WHERE NOT out) AS eu
  FROM days d LEFT JOIN sold s ON s.store_id = d.store_id AND s.product_id = d.product_id AND s.sale_date = d.d
  GROUP BY ALL),
lost AS (
  SELECT *, CASE WHEN in_days > 0 THEN CAST(ui AS DOUBLE) / in_days END AS daily_units FROM per WHERE out_days > 0)
SELECT store_id, product_id, out_days, in_days, daily_units,
       CASE WHEN in_days > 0 THEN greatest(daily_units * out_days - uo, 0) END AS lost_units,
       CASE WHEN in_days > 0 AND eu > 0
            THEN greatest(daily_units * out_days - uo, 0) * CAST(eur AS DOUBLE) / CAST(eu AS DOUBLE) END AS lost_eur
FROM lost
