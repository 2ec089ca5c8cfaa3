-- Median wait from a dropoff to the next pickup in its zone, per zone and hour.
, pickups AS (
  SELECT DISTINCT pickup_location_id AS zone, pickup_datetime AS t FROM silver
), waits AS (
  SELECT s.dropoff_location_id, hour(s.dropoff_datetime)::INTEGER AS dropoff_hour, epoch_us(p.t) - epoch_us(s.dropoff_datetime) AS wait
  FROM silver s ASOF LEFT JOIN pickups p ON p.zone = s.dropoff_location_id AND p.t >= s.dropoff_datetime
)
SELECT dropoff_location_id, dropoff_hour, count(*)::BIGINT AS trips, count(wait)::BIGINT AS followed_trips,
       median(wait) / 60000000.0 AS median_wait_minutes
FROM waits GROUP BY ALL
