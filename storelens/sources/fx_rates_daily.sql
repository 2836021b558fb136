-- fx_rates_daily: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH v AS (
  SELECT rate_date, currency, eur_per_unit FROM (
    SELECT *, row_number() OVER (PARTITION BY rate_date, currency ORDER BY published_at DESC) AS rn
    FROM fx_rates) WHERE rn = 1),
cal AS (
  SELECT c.currency, CAST(d.d AS DATE) AS rate_day
  FROM (SELECT DISTINCT currency FROM fx_rates) c,
       (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS d) d)
SELECT cal.rate_day, cal.currency, v.eur_per_unit, v.rate_date AS source_date
FROM cal ASOF LEFT JOIN v ON cal.currency = v.currency AND cal.rate_day >= v.rate_date
