-- load_stock_snapshots: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
SELECT store_id, product_id, snapshot_date, on_hand, on_order, reported_at,
       on_hand < 0 AS is_negative
FROM (SELECT *, row_number() OVER (PARTITION BY store_id, product_id, snapshot_date
                                   ORDER BY reported_at DESC) AS rn FROM stock_snapshots)
WHERE rn = 1
