-- load_receipts: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
SELECT DISTINCT r.receipt_id, r.store_id, r.member_id, r.cashier_code, r.channel,
       lower(trim(r.payment_method)) AS payment_method, r.currency, r.status, r.opened_at,
       r.closed_at, r.loaded_at, CAST(r.opened_at AS DATE) AS sale_date
FROM receipts r WHERE r.store_id IN (SELECT store_id FROM stores)
