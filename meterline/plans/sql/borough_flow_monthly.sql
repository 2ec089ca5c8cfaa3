-- Trips, exact revenue and means per period and pickup-dropoff borough pair.
SELECT pickup_year, pickup_month, pickup_borough, dropoff_borough,
       count(*)::BIGINT AS total_trips,
       sum(total_c)::DOUBLE / 100 AS total_revenue,
       ((2 * sum(dist_c) + count(dist_c)) // (2 * count(dist_c)))::DOUBLE / 100 AS avg_trip_distance,
       ((2 * sum(dur_c) + count(dur_c)) // (2 * count(dur_c)))::DOUBLE / 100 AS avg_trip_duration_minutes
FROM measured
GROUP BY ALL
