-- member_current_upsert: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH ch AS (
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
  FROM members m LEFT JOIN agg a USING (member_id))
SELECT * FROM cur
