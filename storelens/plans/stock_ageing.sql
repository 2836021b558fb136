-- stock_ageing: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH stock AS (
  SELECT store_id, product_id, snapshot_date, on_hand FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id, snapshot_date
                                 ORDER BY reported_at DESC) AS rn
    FROM stock_snapshots) WHERE rn = 1),
latest AS (
  SELECT * FROM stock QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY snapshot_date DESC) = 1),
units AS (
  SELECT store_id, product_id, snapshot_date, unnest(generate_series(1, on_hand)) AS no FROM latest WHERE on_hand > 0),
moves AS (SELECT DISTINCT movement_id, store_id, product_id, quantity, CAST(moved_at AS DATE) AS d FROM stock_movements WHERE quantity > 0),
daily AS (
  SELECT m.store_id, m.product_id, d, sum(quantity) AS n
  FROM moves m JOIN latest l ON l.store_id = m.store_id AND l.product_id = m.product_id AND m.d < l.snapshot_date
  GROUP BY ALL),
received AS (SELECT *, sum(n) OVER (PARTITION BY store_id, product_id ORDER BY d DESC) AS upto FROM daily),
aged AS (
  SELECT u.store_id, u.product_id, u.snapshot_date, r.d AS received_date, count(*) AS units
  FROM units u LEFT JOIN received r
    ON r.store_id = u.store_id AND r.product_id = u.product_id AND u.no <= r.upto AND u.no > r.upto - r.n
  GROUP BY ALL)
SELECT a.store_id, a.product_id, received_date, snapshot_date, snapshot_date - received_date AS age_days, units,
       CAST(units * unit_cost AS DECIMAL(20,2)) AS cost_value
FROM aged a LEFT JOIN products USING (product_id)
