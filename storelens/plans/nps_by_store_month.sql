-- nps_by_store_month: the same result stated in DuckDB SQL over the raw tables (registered as views
-- under their table names); the tests compare the Spark job with it.
SELECT store_id, date_trunc('month', submitted_at)::DATE AS month_start, count(*) AS responses,
       count(*) FILTER (WHERE score BETWEEN 9 AND 10) AS promoters,
       count(*) FILTER (WHERE NOT (score BETWEEN 9 AND 10) AND NOT (score BETWEEN 0 AND 6))
         AS passives,
       count(*) FILTER (WHERE score BETWEEN 0 AND 6) AS detractors,
       100.0 * (count(*) FILTER (WHERE score BETWEEN 9 AND 10)
                - count(*) FILTER (WHERE score BETWEEN 0 AND 6)) / count(*) AS nps
FROM feedback WHERE score IS NOT NULL AND store_id IS NOT NULL GROUP BY ALL
