-- stream_store_traffic_15min: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH r AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY receipt_id ORDER BY loaded_at) AS rn
                 FROM receipts) WHERE rn = 1),
w AS (SELECT store_id, time_bucket(INTERVAL 15 MINUTE, opened_at) AS window_start, member_id,
             loaded_at
      FROM r WHERE status = 'completed'),
c AS (SELECT * FROM w
      WHERE loaded_at <= window_start + INTERVAL 15 MINUTE + INTERVAL 48 HOUR)
SELECT store_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS receipts, count(DISTINCT member_id) AS members
FROM c GROUP BY ALL
