-- top_search_terms: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH h AS (
  SELECT DISTINCT hit_id, visitor_id, occurred_at, page_type, nullif(trim(regexp_replace(lower(strip_accents(search_query)), '\s+', ' ', 'g')), '') AS term
  FROM site_hits),
c AS (
  SELECT CAST(date_trunc('month', occurred_at) AS DATE) AS month_start, term AS search_term,
         count(*) AS searches, count(DISTINCT visitor_id) AS visitors
  FROM h WHERE page_type = 'search' AND term IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY searches DESC, search_term) AS rn
  FROM c)
SELECT month_start, CAST(rn AS INTEGER) AS rank, search_term, searches, visitors
FROM r WHERE rn <= 20
