-- load_site_hits: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
SELECT DISTINCT hit_id, visitor_id, member_id, occurred_at, received_at, page_type, product_id,
       nullif(trim(regexp_replace(lower(strip_accents(search_query)), '\s+', ' ', 'g')), '') AS search_term, nullif(trim(regexp_replace(lower(strip_accents(utm_source)), '\s+', ' ', 'g')), '') AS source, utm_campaign, device,
       receipt_id, CAST(occurred_at AS DATE) AS event_date, received_at < occurred_at AS clock_skew
FROM site_hits
