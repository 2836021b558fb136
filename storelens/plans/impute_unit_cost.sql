-- impute_unit_cost: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
WITH srt AS (SELECT category, list_sort(list(unit_cost)) AS v, count(*) AS n
             FROM products WHERE unit_cost IS NOT NULL GROUP BY category),
med AS (SELECT category,
               CAST(round(CAST((v[(n + 1) // 2] + v[(n + 2) // 2]) * CAST(0.5 AS DECIMAL(2,1))
                               AS DECIMAL(14,3)), 2) AS DECIMAL(12,2)) AS m FROM srt)
SELECT p.product_id, p.category, CAST(COALESCE(p.unit_cost, med.m) AS DECIMAL(12,2)) AS unit_cost,
       (p.unit_cost IS NULL AND med.m IS NOT NULL) AS imputed
FROM products p LEFT JOIN med ON p.category IS NOT DISTINCT FROM med.category
