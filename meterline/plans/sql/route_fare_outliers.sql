-- Median fare, median deviation and outliers per route, in exact decimals.
, fares AS (
  SELECT pickup_location_id, dropoff_location_id, fare_amount::DECIMAL(18, 6) AS fare FROM silver
), usual AS (
  SELECT pickup_location_id, dropoff_location_id, count(*)::BIGINT AS trips,
         ((list_sort(list(fare))[(count(*) + 1) // 2] + list_sort(list(fare))[count(*) // 2 + 1]) * 0.5)::DECIMAL(18, 6) AS median
  FROM fares GROUP BY ALL
), away AS (
  SELECT f.*, u.trips, u.median, abs(f.fare - u.median)::DECIMAL(18, 6) AS away
  FROM fares f JOIN usual u USING (pickup_location_id, dropoff_location_id)
), spread AS (
  SELECT pickup_location_id, dropoff_location_id,
         ((list_sort(list(away))[(count(*) + 1) // 2] + list_sort(list(away))[count(*) // 2 + 1]) * 0.5)::DECIMAL(18, 6) AS deviation
  FROM away GROUP BY ALL
)
SELECT pickup_location_id, dropoff_location_id, trips, median::DOUBLE AS median_fare, deviation::DOUBLE AS median_deviation,
       CASE WHEN trips >= 10 AND deviation > 0 THEN count(*) FILTER (WHERE away > 5 * deviation)::BIGINT END AS outliers
FROM away JOIN spread USING (pickup_location_id, dropoff_location_id)
GROUP BY pickup_location_id, dropoff_location_id, trips, median, deviation
