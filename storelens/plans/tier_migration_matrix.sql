-- tier_migration_matrix: the same result stated in DuckDB SQL over the raw tables (registered as
-- views under their table names); the tests compare the Spark job with it.
WITH ch AS (
  SELECT DISTINCT ON (change_id) change_id, member_id, op, changed_at, lower(trim(tier)) AS tier
  FROM member_updates WHERE member_id IN (SELECT member_id FROM members)),
yrs AS (SELECT unnest([2023, 2024, 2025]) AS y),
t AS (
  SELECT m.member_id, y.y, m.joined_at, m.tier AS base_tier
  FROM members m JOIN yrs y ON m.joined_at < make_timestamp(y.y + 1, 1, 1, 0, 0, 0)),
st AS (
  SELECT t.member_id, t.y, t.joined_at, t.base_tier,
         arg_max(ch.tier, (ch.changed_at, ch.change_id))
           FILTER (WHERE ch.changed_at < make_timestamp(t.y, 1, 1, 0, 0, 0)) AS tier_start,
         arg_max(ch.tier, (ch.changed_at, ch.change_id))
           FILTER (WHERE ch.changed_at < make_timestamp(t.y + 1, 1, 1, 0, 0, 0)) AS tier_end
  FROM t LEFT JOIN ch
    ON ch.member_id = t.member_id AND ch.op = 'update' AND ch.tier IS NOT NULL
  GROUP BY t.member_id, t.y, t.joined_at, t.base_tier)
SELECT CAST(y AS INTEGER) AS year,
       CASE WHEN year(joined_at) = y THEN 'new' ELSE coalesce(tier_start, base_tier) END AS from_tier,
       coalesce(tier_end, base_tier) AS to_tier,
       count(*) AS members
FROM st GROUP BY ALL
