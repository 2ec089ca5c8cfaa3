-- Per period: trips reported more than once among cleaned rows.
, g AS (
  SELECT pickup_year AS year, pickup_month AS month, count(*) AS n,
         count(DISTINCT (passenger_count, rate_code_id, store_and_forward_flag, payment_type, extra,
                         mta_tax, tip_amount, tolls_amount, improvement_surcharge,
                         congestion_surcharge, airport_fee)) AS variants
  FROM clean
  GROUP BY vendor_id, pickup_datetime, dropoff_datetime, pickup_location_id, dropoff_location_id,
           trip_distance, fare_amount, total_amount, pickup_year, pickup_month
)
SELECT year, month, count(*)::BIGINT AS dup_groups, sum(n)::BIGINT AS dup_rows,
       (sum(n) - count(*))::BIGINT AS removed_rows,
       count(*) FILTER (WHERE variants = 1)::BIGINT AS exact_groups
FROM g WHERE n > 1 GROUP BY ALL
