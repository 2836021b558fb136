-- cashier_void_rates: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH r AS (
  SELECT DISTINCT receipt_id, store_id, cashier_code, status, opened_at
  FROM receipts
  WHERE cashier_code IS NOT NULL AND store_id IN (SELECT store_id FROM stores)),
per AS (
  SELECT store_id, CAST(date_trunc('month', opened_at) AS DATE) AS month, cashier_code,
         count(*) AS receipts,
         count(*) FILTER (WHERE status = 'voided') AS voided,
         count(*) FILTER (WHERE status = 'suspended') AS suspended
  FROM r GROUP BY ALL),
rates AS (
  SELECT *, CAST(voided AS DOUBLE) / receipts AS void_rate,
         CAST(sum(voided) OVER (PARTITION BY store_id, month) AS DOUBLE)
           / sum(receipts) OVER (PARTITION BY store_id, month) AS store_void_rate
  FROM per)
SELECT store_id, month, cashier_code, receipts, voided, suspended, void_rate, store_void_rate,
       CASE WHEN store_void_rate = 0 THEN NULL ELSE void_rate / store_void_rate END
         AS void_rate_vs_store
FROM rates
