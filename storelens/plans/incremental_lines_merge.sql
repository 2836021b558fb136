-- incremental_lines_merge: after every batch is merged, the line table equals the one-shot
-- load of the whole feed; stated in DuckDB SQL over the raw tables, compared by the tests.
WITH l AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY loaded_at DESC) AS rn
    FROM receipt_lines) WHERE rn = 1)
SELECT l.*, CAST(round(quantity * unit_price - discount_amount, 2) AS DECIMAL(18,2)) AS line_value,
       CAST(scanned_at AS DATE) AS sale_date
FROM l WHERE receipt_id IN (SELECT receipt_id FROM receipts)
         AND product_id IN (SELECT product_id FROM products)
