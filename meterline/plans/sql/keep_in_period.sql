-- Per file period, rows whose pickup lies in the file's month and the rest.
SELECT file_year AS year, file_month AS month,
       count(*) FILTER (WHERE pickup_year = file_year AND pickup_month = file_month)::BIGINT AS kept_rows,
       count(*) FILTER (WHERE NOT coalesce(pickup_year = file_year AND pickup_month = file_month, false))::BIGINT AS dropped_rows
FROM derived GROUP BY ALL
