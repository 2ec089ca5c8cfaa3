-- Rejected landing rows judged again with trips of no distance valid. Such trips cannot
-- equal a silver trip, whose distance is positive, so one row of each key passes.
, judged AS (
  SELECT *, pickup_datetime IS NULL AS no_pickup,
    NOT coalesce(pickup_year = file_year AND pickup_month = file_month, false) AS strayed,
    CASE
      WHEN NOT coalesce(fare_amount >= 0, false) THEN 'fare_negative'
      WHEN NOT coalesce(total_amount >= 0, false) THEN 'total_negative'
      WHEN NOT coalesce(trip_duration_minutes > 0 AND trip_duration_minutes <= 1440, false) THEN 'duration_out_of_range'
      WHEN pickup_location_id IS NULL OR dropoff_location_id IS NULL THEN 'location_null'
    END AS later_reason
  FROM derived
), reasoned AS (
  SELECT *,
    CASE WHEN no_pickup THEN 'pickup_null' WHEN strayed THEN 'outside_file_period' WHEN dropoff_datetime IS NULL THEN 'dropoff_null'
         WHEN NOT coalesce(trip_distance > 0, false) THEN 'distance_not_positive' ELSE later_reason END AS old_reason,
    CASE WHEN no_pickup THEN 'pickup_null' WHEN strayed THEN 'outside_file_period' WHEN dropoff_datetime IS NULL THEN 'dropoff_null'
         WHEN NOT coalesce(trip_distance >= 0, false) THEN 'distance_not_positive' ELSE later_reason END AS new_reason
  FROM judged
), counts AS (
  SELECT file_year AS year, file_month AS month, old_reason, new_reason AS outcome, count(*) AS rows
  FROM reasoned WHERE old_reason IS NOT NULL AND new_reason IS NOT NULL GROUP BY ALL
), still AS (
  SELECT file_year AS year, file_month AS month, vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
         dropoff_location_id, trip_distance, fare_amount, total_amount, old_reason, count(*) AS n
  FROM reasoned WHERE new_reason IS NULL GROUP BY ALL
), fit AS (
  SELECT year, month, old_reason, sum(n) AS rows, count(*) AS trips FROM still GROUP BY ALL
)
SELECT year, month, old_reason, outcome, rows::BIGINT AS rows FROM counts
UNION ALL SELECT year, month, old_reason, 'passes', trips::BIGINT FROM fit WHERE old_reason IS NOT NULL
UNION ALL SELECT year, month, coalesce(old_reason, 'duplicate'), 'duplicate', (rows - trips)::BIGINT FROM fit WHERE rows > trips
