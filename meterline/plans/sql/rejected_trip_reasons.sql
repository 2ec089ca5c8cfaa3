-- Landing rows that do not reach silver, per file period and first failing reason.
, reasoned AS (
  SELECT file_year AS year, file_month AS month,
    CASE
      WHEN pickup_datetime IS NULL THEN 'pickup_null'
      WHEN NOT coalesce(pickup_year = file_year AND pickup_month = file_month, false) THEN 'outside_file_period'
      WHEN dropoff_datetime IS NULL THEN 'dropoff_null'
      WHEN NOT coalesce(trip_distance > 0, false) THEN 'distance_not_positive'
      WHEN NOT coalesce(fare_amount >= 0, false) THEN 'fare_negative'
      WHEN NOT coalesce(total_amount >= 0, false) THEN 'total_negative'
      WHEN NOT coalesce(trip_duration_minutes > 0 AND trip_duration_minutes <= 1440, false) THEN 'duration_out_of_range'
      WHEN pickup_location_id IS NULL OR dropoff_location_id IS NULL THEN 'location_null'
    END AS reason
  FROM derived
), failing AS (
  SELECT year, month, reason, count(*) AS rows FROM reasoned WHERE reason IS NOT NULL GROUP BY ALL
), copies AS (
  SELECT c.year, c.month, 'duplicate' AS reason, c.n - coalesce(d.n, 0) AS rows
  FROM (SELECT pickup_year AS year, pickup_month AS month, count(*) AS n FROM clean GROUP BY ALL) c
  LEFT JOIN (SELECT pickup_year AS year, pickup_month AS month, count(*) AS n FROM dedup GROUP BY ALL) d
    USING (year, month)
)
SELECT year, month, reason, rows::BIGINT AS rows FROM failing
UNION ALL
SELECT year, month, reason, rows::BIGINT FROM copies WHERE rows > 0
