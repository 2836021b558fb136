-- month_end_stock: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id, snapshot_date
                                 ORDER BY reported_at DESC) AS rn FROM stock_snapshots)
  WHERE rn = 1)
SELECT store_id, product_id, month, snapshot_date AS count_date, on_hand, on_order
FROM (SELECT *, date_trunc('month', snapshot_date)::DATE AS month,
             row_number() OVER (PARTITION BY store_id, product_id, date_trunc('month', snapshot_date)
                                ORDER BY snapshot_date DESC) AS k FROM v)
WHERE k = 1
