-- Per file period, rows with both times and both location ids present.
SELECT file_year AS year, file_month AS month,
       count(*) FILTER (WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
                        AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL)::BIGINT AS kept_rows,
       count(*) FILTER (WHERE pickup_datetime IS NULL OR dropoff_datetime IS NULL
                        OR pickup_location_id IS NULL OR dropoff_location_id IS NULL)::BIGINT AS dropped_rows
FROM derived GROUP BY ALL
