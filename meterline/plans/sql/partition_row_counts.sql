-- Rows per expected period in the landing, bronze and silver layers.
, landing_n AS (SELECT file_year AS year, file_month AS month, count(*) AS n FROM derived GROUP BY ALL
), bronze_n AS (SELECT file_year AS year, file_month AS month, count(*) AS n FROM derived
                WHERE pickup_year = file_year AND pickup_month = file_month GROUP BY ALL
), silver_n AS (SELECT pickup_year AS year, pickup_month AS month, count(*) AS n FROM dedup GROUP BY ALL)
SELECT 'landing' AS layer, p.period_year AS year, p.period_month AS month, coalesce(n, 0)::BIGINT AS row_count
FROM landing_periods p LEFT JOIN landing_n c ON c.year = p.period_year AND c.month = p.period_month
UNION ALL
SELECT 'bronze', p.period_year, p.period_month, coalesce(n, 0)::BIGINT
FROM landing_periods p LEFT JOIN bronze_n c ON c.year = p.period_year AND c.month = p.period_month
UNION ALL
SELECT 'silver', p.period_year, p.period_month, coalesce(n, 0)::BIGINT
FROM landing_periods p LEFT JOIN silver_n c ON c.year = p.period_year AND c.month = p.period_month
