-- Deduplicated trip keys with the pickup zone's names.
SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id, trip_distance,
       fare_amount, total_amount, pickup_borough, pickup_zone, pickup_service_zone
FROM silver
