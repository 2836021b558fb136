-- home_store_loyalty: the same result stated in DuckDB SQL over the raw tables (registered as views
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

, ch AS (
  SELECT DISTINCT ON (change_id) change_id, member_id, op, changed_at,
         lower(trim(tier)) AS tier, email, home_store_id, marketing_opt_in
  FROM member_updates WHERE member_id IN (SELECT member_id FROM members)),
agg AS (
  SELECT member_id,
         arg_max(tier, (changed_at, change_id)) FILTER (WHERE op = 'update' AND tier IS NOT NULL) AS u_tier,
         arg_max(email, (changed_at, change_id)) FILTER (WHERE op = 'update' AND email IS NOT NULL) AS u_email,
         arg_max(home_store_id, (changed_at, change_id))
           FILTER (WHERE op = 'update' AND home_store_id IS NOT NULL) AS u_home,
         arg_max(marketing_opt_in, (changed_at, change_id))
           FILTER (WHERE op = 'update' AND marketing_opt_in IS NOT NULL) AS u_opt,
         bool_or(op = 'erase') AS erased, max(changed_at) AS last_at
  FROM ch GROUP BY member_id),
cur AS (
  SELECT m.member_id,
         CASE WHEN a.erased THEN NULL ELSE m.card_no END AS card_no,
         CASE WHEN a.erased THEN NULL ELSE m.display_name END AS display_name,
         CASE WHEN a.erased THEN NULL ELSE COALESCE(a.u_email, m.email) END AS email,
         CASE WHEN a.erased THEN NULL ELSE m.birth_date END AS birth_date,
         COALESCE(a.u_home, m.home_store_id) AS home_store_id, m.joined_at,
         COALESCE(a.u_tier, m.tier) AS tier,
         COALESCE(a.u_opt, m.marketing_opt_in) AS marketing_opt_in,
         COALESCE(a.erased, false) AS erased,
         COALESCE(a.last_at, m.joined_at) AS last_changed_at
  FROM members m LEFT JOIN agg a USING (member_id)),
home AS (SELECT member_id, home_store_id FROM cur WHERE home_store_id IS NOT NULL),
pr AS (SELECT DISTINCT member_id, receipt_id, store_id FROM sales WHERE member_id IS NOT NULL),
ps AS (SELECT member_id, store_id, count(*) AS n FROM pr GROUP BY ALL),
j AS (SELECT ps.*, home.home_store_id FROM ps JOIN home USING (member_id))
SELECT member_id, home_store_id, CAST(sum(n) AS BIGINT) AS receipts,
       CAST(coalesce(sum(n) FILTER (WHERE store_id = home_store_id), 0) AS BIGINT) AS home_receipts,
       CAST(coalesce(sum(n) FILTER (WHERE store_id = home_store_id), 0) AS DOUBLE) / sum(n)
         AS home_share,
       arg_max(store_id, (n, -store_id)) AS top_store_id
FROM j GROUP BY member_id, home_store_id
