-- Shared stages of the trip reports, for DuckDB over views named like the
-- delivered tables: raw landing rows of both layouts, typed rows, derived
-- columns, cleaned rows, one survivor per trip key, and zone-enriched silver.
WITH raw AS (
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
         extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, airport_fee, file_year, file_month
  FROM landing_trips
  UNION ALL
  SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
         RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount,
         extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount,
         congestion_surcharge, airport_fee, file_year, file_month
  FROM landing_trips_legacy
), typed AS (
  SELECT TRY_CAST(trunc(VendorID) AS INTEGER) AS vendor_id,
         timezone('UTC', tpep_pickup_datetime) AS pickup_datetime,
         timezone('UTC', tpep_dropoff_datetime) AS dropoff_datetime,
         CAST(passenger_count AS DOUBLE) AS passenger_count,
         CAST(trip_distance AS DOUBLE) AS trip_distance,
         TRY_CAST(trunc(RatecodeID) AS INTEGER) AS rate_code_id,
         store_and_fwd_flag AS store_and_forward_flag,
         TRY_CAST(trunc(PULocationID) AS INTEGER) AS pickup_location_id,
         TRY_CAST(trunc(DOLocationID) AS INTEGER) AS dropoff_location_id,
         TRY_CAST(trunc(payment_type) AS INTEGER) AS payment_type,
         CAST(fare_amount AS DOUBLE) AS fare_amount,
         CAST(extra AS DOUBLE) AS extra,
         CAST(mta_tax AS DOUBLE) AS mta_tax,
         CAST(tip_amount AS DOUBLE) AS tip_amount,
         CAST(tolls_amount AS DOUBLE) AS tolls_amount,
         CAST(improvement_surcharge AS DOUBLE) AS improvement_surcharge,
         CAST(total_amount AS DOUBLE) AS total_amount,
         CAST(congestion_surcharge AS DOUBLE) AS congestion_surcharge,
         CAST(airport_fee AS DOUBLE) AS airport_fee,
         CAST(file_year AS INTEGER) AS file_year,
         CAST(file_month AS INTEGER) AS file_month
  FROM raw
), derived AS (
  SELECT *,
         CAST(pickup_datetime AS DATE) AS pickup_date,
         CAST(dropoff_datetime AS DATE) AS dropoff_date,
         CAST(year(pickup_datetime) AS INTEGER) AS pickup_year,
         CAST(month(pickup_datetime) AS INTEGER) AS pickup_month,
         CAST(day(pickup_datetime) AS INTEGER) AS pickup_day,
         round((floor(epoch(dropoff_datetime)) - floor(epoch(pickup_datetime))) / 60.0, 2)
           AS trip_duration_minutes
  FROM typed
), clean AS (
  SELECT vendor_id, pickup_datetime, dropoff_datetime, pickup_date, dropoff_date, pickup_year,
         pickup_month, pickup_day, passenger_count, trip_distance, trip_duration_minutes,
         rate_code_id, store_and_forward_flag, pickup_location_id, dropoff_location_id,
         payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
         improvement_surcharge, congestion_surcharge, airport_fee, total_amount
  FROM derived
  WHERE pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    AND pickup_year = file_year AND pickup_month = file_month
    AND trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0
    AND trip_duration_minutes > 0 AND trip_duration_minutes <= 1440
    AND pickup_location_id IS NOT NULL AND dropoff_location_id IS NOT NULL
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id,
                 dropoff_location_id, trip_distance, fare_amount, total_amount
    ORDER BY pickup_date NULLS LAST, dropoff_date NULLS LAST, pickup_year NULLS LAST,
             pickup_month NULLS LAST, pickup_day NULLS LAST, passenger_count NULLS LAST,
             trip_duration_minutes NULLS LAST, rate_code_id NULLS LAST,
             store_and_forward_flag NULLS LAST, payment_type NULLS LAST, extra NULLS LAST,
             mta_tax NULLS LAST, tip_amount NULLS LAST, tolls_amount NULLS LAST,
             improvement_surcharge NULLS LAST, congestion_surcharge NULLS LAST,
             airport_fee NULLS LAST) AS survivor
  FROM clean
), dedup AS (
  SELECT * EXCLUDE (survivor) FROM ranked WHERE survivor = 1
), silver AS (
  SELECT d.*, pz.Borough AS pickup_borough, pz.Zone AS pickup_zone,
         pz.service_zone AS pickup_service_zone, dz.Borough AS dropoff_borough,
         dz.Zone AS dropoff_zone, dz.service_zone AS dropoff_service_zone
  FROM dedup d
  LEFT JOIN taxi_zones pz ON pz.LocationID = d.pickup_location_id
  LEFT JOIN taxi_zones dz ON dz.LocationID = d.dropoff_location_id
), measured AS (
  SELECT *,
         round(total_amount * 100)::BIGINT AS total_c,
         round(fare_amount * 100)::BIGINT AS fare_c,
         round(trip_distance * 100)::BIGINT AS dist_c,
         round(trip_duration_minutes * 100)::BIGINT AS dur_c
  FROM silver
)
, rule_text(rule_order, rule_name, description) AS (
  VALUES
    (0, 'row_count_positive', 'row count > 0'),
    (1, 'pickup_datetime_not_null', 'pickup_datetime is not null'),
    (2, 'dropoff_datetime_not_null', 'dropoff_datetime is not null'),
    (3, 'pickup_date_not_null', 'pickup_date is not null'),
    (4, 'trip_distance_not_null', 'trip_distance is not null'),
    (5, 'fare_amount_not_null', 'fare_amount is not null'),
    (6, 'total_amount_not_null', 'total_amount is not null'),
    (7, 'pickup_location_id_not_null', 'pickup_location_id is not null'),
    (8, 'dropoff_location_id_not_null', 'dropoff_location_id is not null'),
    (9, 'trip_distance_positive', 'trip_distance > 0'),
    (10, 'fare_amount_non_negative', 'fare_amount >= 0'),
    (11, 'total_amount_non_negative', 'total_amount >= 0'),
    (12, 'duration_positive', 'trip_duration_minutes > 0'),
    (13, 'duration_reasonable', 'trip_duration_minutes <= 1440'),
    (14, 'no_future_pickup_dates', 'pickup_date <= as-of date'),
    (15, 'expected_year_month', 'pickup year and month = those of the period')
), landing_rows AS (
  SELECT file_year AS year, file_month AS month, * FROM derived
), landing_expected AS (
  SELECT DISTINCT period_year AS year, period_month AS month FROM landing_periods
), silver_rows AS (
  SELECT pickup_year AS year, pickup_month AS month, * FROM dedup
), silver_expected AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
  FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)
), landing_counts AS (
  SELECT e.year, e.month,
    count(r.year) AS row_count,
    count(r.year) FILTER (WHERE r.pickup_datetime IS NULL) AS pickup_datetime_not_null,
    count(r.year) FILTER (WHERE r.dropoff_datetime IS NULL) AS dropoff_datetime_not_null,
    count(r.year) FILTER (WHERE r.pickup_date IS NULL) AS pickup_date_not_null,
    count(r.year) FILTER (WHERE r.trip_distance IS NULL) AS trip_distance_not_null,
    count(r.year) FILTER (WHERE r.fare_amount IS NULL) AS fare_amount_not_null,
    count(r.year) FILTER (WHERE r.total_amount IS NULL) AS total_amount_not_null,
    count(r.year) FILTER (WHERE r.pickup_location_id IS NULL) AS pickup_location_id_not_null,
    count(r.year) FILTER (WHERE r.dropoff_location_id IS NULL) AS dropoff_location_id_not_null,
    count(r.year) FILTER (WHERE r.trip_distance <= 0) AS trip_distance_positive,
    count(r.year) FILTER (WHERE r.fare_amount < 0) AS fare_amount_non_negative,
    count(r.year) FILTER (WHERE r.total_amount < 0) AS total_amount_non_negative,
    count(r.year) FILTER (WHERE r.trip_duration_minutes <= 0) AS duration_positive,
    count(r.year) FILTER (WHERE r.trip_duration_minutes > 1440) AS duration_reasonable,
    count(r.year) FILTER (WHERE r.pickup_date > DATE '2025-06-30') AS no_future_pickup_dates,
    count(r.year) FILTER (WHERE year(r.pickup_datetime) <> r.year
                          OR month(r.pickup_datetime) <> r.month) AS expected_year_month
  FROM landing_expected e LEFT JOIN landing_rows r ON r.year = e.year AND r.month = e.month
  GROUP BY e.year, e.month
), silver_counts AS (
  SELECT e.year, e.month,
    count(r.year) AS row_count,
    count(r.year) FILTER (WHERE r.pickup_datetime IS NULL) AS pickup_datetime_not_null,
    count(r.year) FILTER (WHERE r.dropoff_datetime IS NULL) AS dropoff_datetime_not_null,
    count(r.year) FILTER (WHERE r.pickup_date IS NULL) AS pickup_date_not_null,
    count(r.year) FILTER (WHERE r.trip_distance IS NULL) AS trip_distance_not_null,
    count(r.year) FILTER (WHERE r.fare_amount IS NULL) AS fare_amount_not_null,
    count(r.year) FILTER (WHERE r.total_amount IS NULL) AS total_amount_not_null,
    count(r.year) FILTER (WHERE r.pickup_location_id IS NULL) AS pickup_location_id_not_null,
    count(r.year) FILTER (WHERE r.dropoff_location_id IS NULL) AS dropoff_location_id_not_null,
    count(r.year) FILTER (WHERE r.trip_distance <= 0) AS trip_distance_positive,
    count(r.year) FILTER (WHERE r.fare_amount < 0) AS fare_amount_non_negative,
    count(r.year) FILTER (WHERE r.total_amount < 0) AS total_amount_non_negative,
    count(r.year) FILTER (WHERE r.trip_duration_minutes <= 0) AS duration_positive,
    count(r.year) FILTER (WHERE r.trip_duration_minutes > 1440) AS duration_reasonable,
    count(r.year) FILTER (WHERE r.pickup_date > DATE '2025-06-30') AS no_future_pickup_dates,
    count(r.year) FILTER (WHERE year(r.pickup_datetime) <> r.year
                          OR month(r.pickup_datetime) <> r.month) AS expected_year_month
  FROM silver_expected e LEFT JOIN silver_rows r ON r.year = e.year AND r.month = e.month
  GROUP BY e.year, e.month
), landing_long AS (
  UNPIVOT (SELECT *, CASE WHEN row_count > 0 THEN 0 ELSE 1 END AS row_count_positive FROM landing_counts)
  ON COLUMNS(* EXCLUDE (year, month, row_count)) INTO NAME rule_name VALUE failed_count
), silver_long AS (
  UNPIVOT (SELECT *, CASE WHEN row_count > 0 THEN 0 ELSE 1 END AS row_count_positive FROM silver_counts)
  ON COLUMNS(* EXCLUDE (year, month, row_count)) INTO NAME rule_name VALUE failed_count
), landing_rule_results AS (
  SELECT l.year, l.month, l.rule_name, CASE WHEN l.failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
         l.failed_count::BIGINT AS failed_count, t.description
  FROM landing_long l JOIN rule_text t USING (rule_name)
), silver_rule_results AS (
  SELECT l.year, l.month, l.rule_name, CASE WHEN l.failed_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
         l.failed_count::BIGINT AS failed_count, t.description
  FROM silver_long l JOIN rule_text t USING (rule_name)
)
