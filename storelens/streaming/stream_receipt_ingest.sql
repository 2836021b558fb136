-- stream_receipt_ingest: once the whole feed has streamed, the ingested table equals the one-shot
-- receipt load; stated in DuckDB SQL over the raw tables, compared by the tests.
SELECT DISTINCT r.receipt_id, r.store_id, r.member_id, r.cashier_code, r.channel,
       lower(trim(r.payment_method)) AS payment_method, r.currency, r.status, r.opened_at,
       r.closed_at, r.loaded_at, CAST(r.opened_at AS DATE) AS sale_date
FROM receipts r WHERE r.store_id IN (SELECT store_id FROM stores)
