-- repeat_delivery_counts: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH rc AS (
  SELECT 'receipts' AS table_name, CAST(loaded_at AS DATE) AS load_date, count(*) AS rows
  FROM receipts GROUP BY ALL
  UNION ALL
  SELECT 'receipt_lines', CAST(loaded_at AS DATE), count(*) FROM receipt_lines GROUP BY ALL
  UNION ALL
  SELECT 'site_hits', CAST(received_at AS DATE), count(*) FROM site_hits GROUP BY ALL
  UNION ALL
  SELECT 'member_updates', CAST(received_at AS DATE), count(*) FROM member_updates GROUP BY ALL),
dc AS (
  SELECT 'receipts' AS table_name, CAST(loaded_at AS DATE) AS load_date, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM receipts) GROUP BY ALL
  UNION ALL
  SELECT 'receipt_lines', CAST(loaded_at AS DATE), count(*)
  FROM (SELECT DISTINCT * FROM receipt_lines) GROUP BY ALL
  UNION ALL
  SELECT 'site_hits', CAST(received_at AS DATE), count(*)
  FROM (SELECT DISTINCT * FROM site_hits) GROUP BY ALL
  UNION ALL
  SELECT 'member_updates', CAST(received_at AS DATE), count(*)
  FROM (SELECT DISTINCT * FROM member_updates) GROUP BY ALL)
SELECT rc.table_name, rc.load_date, rc.rows, dc.distinct_rows, rc.rows - dc.distinct_rows AS repeated_rows
FROM rc JOIN dc USING (table_name, load_date)
