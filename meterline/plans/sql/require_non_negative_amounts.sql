-- Per file period, rows whose fare and total are zero or more, and the rest.
SELECT file_year AS year, file_month AS month,
       count(*) FILTER (WHERE fare_amount >= 0 AND total_amount >= 0)::BIGINT AS kept_rows,
       count(*) FILTER (WHERE NOT coalesce(fare_amount >= 0 AND total_amount >= 0, false))::BIGINT AS dropped_rows
FROM derived GROUP BY ALL
