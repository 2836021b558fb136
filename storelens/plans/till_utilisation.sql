-- till_utilisation: the same result stated in DuckDB SQL over the raw tables (registered as
-- views under their table names); the tests compare the Spark job with it.
-- Each store's hour is cut wherever a shift or receipt begins or ends, and every piece is looked up.
WITH shifts AS (
  SELECT DISTINCT shift_id, till_id, store_id, signed_on_at AS a, signed_off_at AS b
  FROM till_shifts WHERE signed_off_at > signed_on_at),
serving AS (
  SELECT DISTINCT r.receipt_id, t.till_id, r.opened_at AS a, r.closed_at AS b
  FROM receipts r JOIN till_receipts t USING (receipt_id) WHERE r.closed_at > r.opened_at),
hours AS (
  SELECT DISTINCT store_id, h FROM (
    SELECT store_id, b, unnest(generate_series(date_trunc('hour', a), b, INTERVAL 1 HOUR)) AS h FROM shifts)
  WHERE h < b),
tills AS (SELECT DISTINCT store_id, till_id FROM shifts),
moments AS (
  SELECT store_id, h, h AS t FROM hours
  UNION SELECT store_id, h, h + INTERVAL 1 HOUR FROM hours
  UNION SELECT store_id, date_trunc('hour', a), a FROM shifts
  UNION SELECT store_id, date_trunc('hour', b), b FROM shifts
  UNION SELECT l.store_id, date_trunc('hour', s.a), s.a FROM serving s JOIN tills l USING (till_id)
  UNION SELECT l.store_id, date_trunc('hour', s.b), s.b FROM serving s JOIN tills l USING (till_id)),
pieces AS (
  SELECT m.store_id, m.h, m.t AS a, lead(m.t) OVER (PARTITION BY m.store_id, m.h ORDER BY m.t) AS b
  FROM moments m SEMI JOIN hours USING (store_id, h)),
states AS (
  SELECT p.store_id, p.h, p.a, p.b, l.till_id,
         EXISTS (SELECT 1 FROM serving s WHERE s.till_id = l.till_id AND s.a <= p.a AND s.b >= p.b) AS busy
  FROM pieces p JOIN tills l USING (store_id)
  WHERE p.b > p.a
    AND EXISTS (SELECT 1 FROM shifts s
                WHERE s.till_id = l.till_id AND s.store_id = p.store_id AND s.a <= p.a AND s.b >= p.b)),
free AS (
  SELECT store_id, h, a, b, bool_and(busy) AS all_busy FROM states GROUP BY ALL),
queues AS (
  SELECT store_id, h, sum(epoch_us(b) - epoch_us(a)) FILTER (WHERE all_busy) / 1e6 AS all_busy_s
  FROM free GROUP BY ALL)
SELECT store_id, h AS hour_start, count(DISTINCT till_id) AS tills,
       sum(epoch_us(b) - epoch_us(a)) / 1e6 AS open_s,
       coalesce(sum(epoch_us(b) - epoch_us(a)) FILTER (WHERE busy), 0) / 1e6 AS busy_s,
       coalesce(sum(epoch_us(b) - epoch_us(a)) FILTER (WHERE busy), 0) / sum(epoch_us(b) - epoch_us(a)) AS utilisation,
       coalesce(any_value(all_busy_s), 0) AS all_busy_s
FROM states JOIN queues USING (store_id, h) GROUP BY store_id, h
