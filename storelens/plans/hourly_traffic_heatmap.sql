-- hourly_traffic_heatmap: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH r AS (SELECT DISTINCT receipt_id, store_id, opened_at FROM receipts WHERE status = 'completed'),
span AS (SELECT store_id, min(CAST(opened_at AS DATE)) AS a, max(CAST(opened_at AS DATE)) AS b
         FROM r GROUP BY ALL),
days AS (SELECT store_id, CAST(isodow(d) AS INTEGER) AS weekday, count(*) AS weeks
         FROM (SELECT store_id, unnest(generate_series(a, b, INTERVAL 1 DAY)) AS d FROM span)
         GROUP BY ALL),
c AS (SELECT store_id, CAST(isodow(opened_at) AS INTEGER) AS weekday,
             CAST(hour(opened_at) AS INTEGER) AS hour, count(*) AS receipts FROM r GROUP BY ALL)
SELECT c.store_id, c.weekday, c.hour, c.receipts, days.weeks,
       CAST(c.receipts AS DOUBLE) / days.weeks AS avg_receipts
FROM c JOIN days USING (store_id, weekday)
