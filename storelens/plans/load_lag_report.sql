-- load_lag_report: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH l AS (
  SELECT 'receipts' AS table_name, CAST(opened_at AS DATE) AS event_date,
         date_diff('microsecond', opened_at, loaded_at) / 1e6 AS lag FROM receipts
  UNION ALL
  SELECT 'receipt_lines', CAST(scanned_at AS DATE),
         date_diff('microsecond', scanned_at, loaded_at) / 1e6 FROM receipt_lines
  UNION ALL
  SELECT 'site_hits', CAST(occurred_at AS DATE),
         date_diff('microsecond', occurred_at, received_at) / 1e6 FROM site_hits
  UNION ALL
  SELECT 'member_updates', CAST(changed_at AS DATE),
         date_diff('microsecond', changed_at, received_at) / 1e6 FROM member_updates)
SELECT table_name, event_date, count(*) AS rows, median(lag) AS median_lag_s,
       CAST(trunc(max(lag)) AS BIGINT) AS max_lag_s,
       count(*) FILTER (WHERE lag > 86400) AS late_rows,
       count(*) FILTER (WHERE lag < 0) AS negative_rows
FROM l GROUP BY ALL
