-- stream_daily_category_sales: the running totals once the whole line feed has streamed, stated in
-- DuckDB SQL over the raw tables (registered as views under their names); compared by the tests.
WITH lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY receipt_id, line_no ORDER BY loaded_at DESC) AS rn
    FROM receipt_lines) WHERE rn = 1),
heads AS (
  SELECT DISTINCT receipt_id, currency, opened_at FROM receipts WHERE status = 'completed')
SELECT CAST(h.opened_at AS DATE) AS sale_date, p.category, h.currency,
       CAST(sum(round(l.quantity * l.unit_price - l.discount_amount, 2)) AS DECIMAL(18,2))
         AS net_value,
       count(*) AS lines
FROM lines l JOIN heads h USING (receipt_id) LEFT JOIN products p USING (product_id)
GROUP BY ALL
