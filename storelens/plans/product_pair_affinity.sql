-- product_pair_affinity: the same result stated in DuckDB SQL over the raw tables (registered
-- as views under their names). It enumerates all pairs per basket, which is fine for a
-- small test table; the Spark job mines them with FP-growth instead.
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

, b AS (SELECT DISTINCT receipt_id, product_id FROM sales
        WHERE NOT is_return AND product_id IS NOT NULL),
n AS (SELECT count(DISTINCT receipt_id) AS n FROM b),
single AS (SELECT product_id, count(*) AS c FROM b GROUP BY product_id),
pairs AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS together
          FROM b x JOIN b y ON x.receipt_id = y.receipt_id AND x.product_id < y.product_id
          GROUP BY ALL)
SELECT p.product_a, p.product_b, p.together,
       CAST(p.together AS DOUBLE) / n.n AS support,
       CAST(p.together AS DOUBLE) / sa.c AS confidence_ab,
       CAST(p.together AS DOUBLE) / sb.c AS confidence_ba,
       CAST(p.together AS DOUBLE) * n.n / (sa.c * sb.c) AS lift
FROM pairs p CROSS JOIN n
JOIN single sa ON sa.product_id = p.product_a
JOIN single sb ON sb.product_id = p.product_b
WHERE p.together >= greatest(5, ceil(0.0005 * n.n - 1e-9))
