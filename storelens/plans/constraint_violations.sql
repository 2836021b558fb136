-- constraint_violations: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
SELECT 'receipts_unknown_store' AS rule, 'receipts' AS table_name,
       (SELECT count(*) FROM receipts) AS checked_rows,
       (SELECT count(*) FROM receipts WHERE store_id NOT IN (SELECT store_id FROM stores))
         AS violating_rows
UNION ALL SELECT 'lines_orphan_receipt', 'receipt_lines', (SELECT count(*) FROM receipt_lines),
       (SELECT count(*) FROM receipt_lines WHERE receipt_id NOT IN (SELECT receipt_id FROM receipts))
UNION ALL SELECT 'lines_null_product', 'receipt_lines', (SELECT count(*) FROM receipt_lines),
       (SELECT count(*) FROM receipt_lines WHERE product_id IS NULL)
UNION ALL SELECT 'lines_unknown_product', 'receipt_lines', (SELECT count(*) FROM receipt_lines),
       (SELECT count(*) FROM receipt_lines WHERE product_id IS NOT NULL
          AND product_id NOT IN (SELECT product_id FROM products))
UNION ALL SELECT 'lines_zero_quantity', 'receipt_lines', (SELECT count(*) FROM receipt_lines),
       (SELECT count(*) FROM receipt_lines WHERE quantity = 0)
UNION ALL SELECT 'lines_return_sign', 'receipt_lines', (SELECT count(*) FROM receipt_lines),
       (SELECT count(*) FROM receipt_lines
         WHERE (is_return AND quantity > 0) OR (NOT is_return AND quantity < 0))
UNION ALL SELECT 'updates_unknown_member', 'member_updates', (SELECT count(*) FROM member_updates),
       (SELECT count(*) FROM member_updates WHERE member_id NOT IN (SELECT member_id FROM members))
UNION ALL SELECT 'hits_clock_skew', 'site_hits', (SELECT count(*) FROM site_hits),
       (SELECT count(*) FROM site_hits WHERE received_at < occurred_at)
UNION ALL SELECT 'stock_negative', 'stock_snapshots', (SELECT count(*) FROM stock_snapshots),
       (SELECT count(*) FROM stock_snapshots WHERE on_hand < 0)
UNION ALL SELECT 'feedback_score_range', 'feedback', (SELECT count(*) FROM feedback),
       (SELECT count(*) FROM feedback WHERE score IS NOT NULL AND score NOT BETWEEN 0 AND 10)
