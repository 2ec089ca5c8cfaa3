-- Per file period, rows with a positive distance and the rest.
SELECT file_year AS year, file_month AS month,
       count(*) FILTER (WHERE trip_distance > 0)::BIGINT AS kept_rows,
       count(*) FILTER (WHERE NOT coalesce(trip_distance > 0, false))::BIGINT AS dropped_rows
FROM derived GROUP BY ALL
