-- Expected periods with no landing row of their own month.
SELECT p.period_year AS year, p.period_month AS month,
       CASE WHEN p.file_name IS NULL THEN 'missing' ELSE '0 rows' END AS error
FROM landing_periods p
WHERE NOT EXISTS (SELECT 1 FROM derived d WHERE d.file_year = p.period_year AND d.file_month = p.period_month
                  AND d.pickup_year = d.file_year AND d.pickup_month = d.file_month)
