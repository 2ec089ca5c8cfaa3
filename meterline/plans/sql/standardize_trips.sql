-- Both landing layouts renamed and typed to the silver names and types.
SELECT vendor_id, pickup_datetime, dropoff_datetime, passenger_count, trip_distance, rate_code_id,
       store_and_forward_flag, pickup_location_id, dropoff_location_id, payment_type, fare_amount, extra,
       mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge,
       airport_fee, file_year, file_month
FROM typed
