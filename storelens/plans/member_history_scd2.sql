-- member_history_scd2: the same result stated in DuckDB SQL over the raw tables (registered as
-- views under their table names); the tests compare the Spark job with it.
WITH ch AS (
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
  FROM starts)
SELECT v.member_id, CAST(v.version AS INTEGER) AS version, v.tier, v.home_store_id,
       v.marketing_opt_in, v.valid_from, coalesce(v.nxt, e.eat) AS valid_to,
       v.nxt IS NULL AND e.member_id IS NULL AS is_current
FROM v LEFT JOIN er e USING (member_id)
