-- category_frequent_itemsets: the same result stated in DuckDB SQL over the raw tables
-- (registered as views under their names). It enumerates every subset of every basket, which
-- is fine for a small test table; the Spark job mines the sets with FP-growth instead.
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

, b AS (SELECT receipt_id, list_sort(list(DISTINCT category)) AS items
        FROM sales WHERE NOT is_return AND category IS NOT NULL GROUP BY receipt_id),
n AS (SELECT count(*) AS n FROM b),
masks AS (SELECT items, unnest(range(1, CAST(1 AS BIGINT) << len(items))) AS m FROM b),
sub AS (SELECT list_filter(items, lambda x, i: ((m >> (i - 1)) & 1) = 1) AS itemset FROM masks),
c AS (SELECT itemset, count(*) AS baskets FROM sub GROUP BY itemset)
SELECT c.itemset, CAST(len(c.itemset) AS INTEGER) AS size, c.baskets,
       CAST(c.baskets AS DOUBLE) / n.n AS support
FROM c CROSS JOIN n
WHERE c.baskets >= greatest(1, ceil(0.01 * n.n - 1e-9))
