-- load_stores: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
SELECT store_id, store_code, regexp_replace(store_name, '^\s+|\s+$', '', 'g') AS store_name,
       format, city, sales_region, country_currency, opened_on, closed_on, floor_sqm,
       format = 'online' AS is_online,
       CAST(greatest(0, date_diff('day', greatest(opened_on, DATE '2023-01-01'),
                                  least(coalesce(closed_on, DATE '2026-01-01'), DATE '2026-01-01')))
            AS INTEGER) AS open_days_in_period
FROM stores
