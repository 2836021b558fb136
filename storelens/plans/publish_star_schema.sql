-- publish_star_schema: the same result stated in DuckDB SQL over the raw tables (registered as views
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
ch AS (
  SELECT DISTINCT ON (change_id) change_id, member_id, op, changed_at,
         lower(trim(tier)) AS tier, home_store_id, marketing_opt_in
  FROM member_updates WHERE member_id IN (SELECT member_id FROM members)),
er AS (
  SELECT member_id, min(changed_at) AS eat,
         arg_min(change_id, (changed_at, change_id)) AS ecid
  FROM ch WHERE op = 'erase' GROUP BY member_id),
ev AS (
  SELECT member_id, joined_at AS ts, -1 AS cid, 0 AS ord, tier, home_store_id, marketing_opt_in
  FROM members
  UNION ALL
  SELECT c.member_id, c.changed_at, c.change_id, 1, c.tier, c.home_store_id, c.marketing_opt_in
  FROM ch c LEFT JOIN er e USING (member_id)
  WHERE c.op = 'update'
    AND (e.member_id IS NULL OR c.changed_at < e.eat
         OR (c.changed_at = e.eat AND c.change_id < e.ecid))),
st AS (
  SELECT *,
         last_value(tier IGNORE NULLS) OVER w AS s_tier,
         last_value(home_store_id IGNORE NULLS) OVER w AS s_home,
         last_value(marketing_opt_in IGNORE NULLS) OVER w AS s_opt
  FROM ev
  WINDOW w AS (PARTITION BY member_id ORDER BY ord, ts, cid
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
chg AS (
  SELECT *, lag(s_tier) OVER w2 AS p_tier, lag(s_home) OVER w2 AS p_home,
         lag(s_opt) OVER w2 AS p_opt, row_number() OVER w2 AS rn
  FROM st WINDOW w2 AS (PARTITION BY member_id ORDER BY ord, ts, cid)),
starts AS (
  SELECT * FROM chg
  WHERE rn = 1 OR s_tier IS DISTINCT FROM p_tier OR s_home IS DISTINCT FROM p_home
     OR s_opt IS DISTINCT FROM p_opt),
v AS (
  SELECT member_id, ts AS valid_from, s_tier AS tier, s_home AS home_store_id,
         s_opt AS marketing_opt_in,
         row_number() OVER (PARTITION BY member_id ORDER BY ord, ts, cid) AS version,
         lead(ts) OVER (PARTITION BY member_id ORDER BY ord, ts, cid) AS nxt
  FROM starts),
history AS (
SELECT v.member_id, CAST(v.version AS INTEGER) AS version, v.tier, v.home_store_id,
       v.marketing_opt_in, v.valid_from, coalesce(v.nxt, e.eat) AS valid_to,
       v.nxt IS NULL AND e.member_id IS NULL AS is_current
FROM v LEFT JOIN er e USING (member_id)),
same AS (
  SELECT product_id, min(product_id) OVER (PARTITION BY upper(regexp_replace(sku, '^\s+|\s+$', '', 'g'))) AS canonical, upper(regexp_replace(sku, '^\s+|\s+$', '', 'g')) AS sku_norm FROM products)
SELECT s.receipt_id, s.line_no, date_diff('day', DATE '1970-01-01', s.sale_date) AS date_key, coalesce(t.store_id, -1) AS store_key,
       coalesce(p.canonical, -1) AS product_key, coalesce((h.member_id << 20) + h.version, -1) AS member_key,
       s.sale_date, t.store_code, p.sku_norm, h.member_id, h.version AS member_version, s.quantity, s.local_value, s.eur_value
FROM sales s LEFT JOIN stores t USING (store_id) LEFT JOIN same p ON p.product_id = s.product_id
LEFT JOIN history h ON h.member_id = s.member_id AND h.valid_from <= s.opened_at
 AND (h.valid_to IS NULL OR s.opened_at < h.valid_to)
