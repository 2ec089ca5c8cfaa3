-- Trips and exact rounded means per period and dropoff zone names.
SELECT pickup_year, pickup_month, dropoff_borough, dropoff_zone, dropoff_service_zone,
       count(*)::BIGINT AS total_trips,
       sum(total_c)::DOUBLE / 100 AS total_revenue,
       ((2 * sum(total_c) + count(total_c)) // (2 * count(total_c)))::DOUBLE / 100 AS avg_total_amount,
       ((2 * sum(fare_c) + count(fare_c)) // (2 * count(fare_c)))::DOUBLE / 100 AS avg_fare_amount,
       ((2 * sum(dist_c) + count(dist_c)) // (2 * count(dist_c)))::DOUBLE / 100 AS avg_trip_distance,
       ((2 * sum(dur_c) + count(dur_c)) // (2 * count(dur_c)))::DOUBLE / 100 AS avg_trip_duration_minutes
FROM measured
GROUP BY ALL
