-- Per file period, rows with a duration in (0, 1440] minutes, and the rest.
SELECT file_year AS year, file_month AS month,
       count(*) FILTER (WHERE trip_duration_minutes > 0 AND trip_duration_minutes <= 1440)::BIGINT AS kept_rows,
       count(*) FILTER (WHERE NOT coalesce(trip_duration_minutes > 0 AND trip_duration_minutes <= 1440, false))::BIGINT
         AS dropped_rows
FROM derived GROUP BY ALL
