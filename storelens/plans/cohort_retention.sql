-- cohort_retention: the same result stated in DuckDB SQL over the raw tables (registered as views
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

, a AS (SELECT DISTINCT member_id, date_trunc('month', sale_date)::DATE AS month
        FROM sales WHERE member_id IS NOT NULL),
c AS (SELECT member_id, min(month) AS cohort_month FROM a GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY ALL),
last AS (SELECT max(month) AS lm FROM a),
grid AS (
  SELECT cohort_month, cohort_size,
         CAST(unnest(range(0, datediff('month', cohort_month, lm) + 1)) AS INTEGER) AS months_since
  FROM sizes, last),
act AS (
  SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.month) AS INTEGER) AS months_since,
         count(*) AS n
  FROM a JOIN c USING (member_id) GROUP BY ALL)
SELECT g.cohort_month, g.months_since, g.cohort_size, COALESCE(act.n, 0) AS active_members,
       CAST(COALESCE(act.n, 0) AS DOUBLE) / g.cohort_size AS retention
FROM grid g LEFT JOIN act USING (cohort_month, months_since)
