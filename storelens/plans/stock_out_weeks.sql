-- stock_out_weeks: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH v AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id, snapshot_date
                                 ORDER BY reported_at DESC) AS rn FROM stock_snapshots)
  WHERE rn = 1),
i AS (SELECT *, on_hand <= 0 AS out,
             sum(CASE WHEN on_hand <= 0 THEN 0 ELSE 1 END) OVER (
               PARTITION BY store_id, product_id ORDER BY snapshot_date) AS isl FROM v),
runs AS (SELECT store_id, product_id, max(n) AS longest FROM (
           SELECT store_id, product_id, isl, count(*) AS n FROM i WHERE out GROUP BY ALL)
         GROUP BY ALL)
SELECT store_id, product_id, count(*) AS counts, count(*) FILTER (WHERE out) AS out_counts,
       CAST(count(*) FILTER (WHERE out) AS DOUBLE) / count(*) AS out_share,
       CAST(COALESCE(max(runs.longest), 0) AS INTEGER) AS longest_run,
       max(snapshot_date) FILTER (WHERE out) AS last_out_date
FROM i LEFT JOIN runs USING (store_id, product_id) GROUP BY store_id, product_id
