-- NULL counts of the nineteen typed trip columns per landing file period.
, nulls AS (
  SELECT file_year AS year, file_month AS month, count(*) AS row_count,
    count(*) FILTER (WHERE vendor_id IS NULL) AS vendor_id,
    count(*) FILTER (WHERE pickup_datetime IS NULL) AS pickup_datetime,
    count(*) FILTER (WHERE dropoff_datetime IS NULL) AS dropoff_datetime,
    count(*) FILTER (WHERE passenger_count IS NULL) AS passenger_count,
    count(*) FILTER (WHERE trip_distance IS NULL) AS trip_distance,
    count(*) FILTER (WHERE rate_code_id IS NULL) AS rate_code_id,
    count(*) FILTER (WHERE store_and_forward_flag IS NULL) AS store_and_forward_flag,
    count(*) FILTER (WHERE pickup_location_id IS NULL) AS pickup_location_id,
    count(*) FILTER (WHERE dropoff_location_id IS NULL) AS dropoff_location_id,
    count(*) FILTER (WHERE payment_type IS NULL) AS payment_type,
    count(*) FILTER (WHERE fare_amount IS NULL) AS fare_amount,
    count(*) FILTER (WHERE extra IS NULL) AS extra,
    count(*) FILTER (WHERE mta_tax IS NULL) AS mta_tax,
    count(*) FILTER (WHERE tip_amount IS NULL) AS tip_amount,
    count(*) FILTER (WHERE tolls_amount IS NULL) AS tolls_amount,
    count(*) FILTER (WHERE improvement_surcharge IS NULL) AS improvement_surcharge,
    count(*) FILTER (WHERE total_amount IS NULL) AS total_amount,
    count(*) FILTER (WHERE congestion_surcharge IS NULL) AS congestion_surcharge,
    count(*) FILTER (WHERE airport_fee IS NULL) AS airport_fee
  FROM typed GROUP BY ALL
), long AS (
  UNPIVOT nulls ON COLUMNS(* EXCLUDE (year, month, row_count)) INTO NAME column_name VALUE null_count
)
SELECT year, month, column_name, null_count::BIGINT AS null_count, row_count::BIGINT AS row_count FROM long
