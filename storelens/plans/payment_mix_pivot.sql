-- payment_mix_pivot: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH r AS (
  SELECT DISTINCT receipt_id, store_id, opened_at, lower(trim(payment_method)) AS m
  FROM receipts WHERE status = 'completed')
SELECT store_id, date_trunc('month', opened_at)::DATE AS month,
       count(*) FILTER (WHERE m = 'card') AS card, count(*) FILTER (WHERE m = 'cash') AS cash,
       count(*) FILTER (WHERE m = 'voucher') AS voucher,
       count(*) FILTER (WHERE m = 'mobile') AS mobile,
       count(*) FILTER (WHERE m IS NULL OR m NOT IN ('card', 'cash', 'voucher', 'mobile'))
         AS unknown,
       count(*) AS total
FROM r GROUP BY ALL
