-- Republished files against their first delivery, as multisets of whole rows.
, first_rows AS (
  SELECT * FROM landing_trips WHERE (file_year, file_month) IN ((2024, 3), (2025, 7))
), again AS (
  SELECT * EXCLUDE (delivered_at) FROM landing_redeliveries WHERE (file_year, file_month) IN ((2024, 3), (2025, 7))
), tagged AS (
  SELECT *, 1 AS a, 0 AS b FROM first_rows
  UNION ALL
  SELECT *, 0 AS a, 1 AS b FROM again
), per_row AS (
  SELECT file_year, file_month, sum(a) AS a, sum(b) AS b FROM tagged
  GROUP BY VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee, cbd_congestion_fee, file_year, file_month
)
SELECT file_year AS year, file_month AS month, sum(a)::BIGINT AS first_rows, sum(b)::BIGINT AS redelivered_rows,
       sum(greatest(a - b, 0))::BIGINT AS only_first, sum(greatest(b - a, 0))::BIGINT AS only_redelivered,
       sum(least(a, b))::BIGINT AS both
FROM per_row GROUP BY ALL
