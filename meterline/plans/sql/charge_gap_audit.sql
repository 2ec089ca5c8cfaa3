-- Totals against the sum of their charges, per period and payment type.
, gaps AS (
  SELECT pickup_year, pickup_month, payment_type,
         round(total_amount * 100)::BIGINT
         - coalesce(round(fare_amount * 100)::BIGINT, 0)
         - coalesce(round(extra * 100)::BIGINT, 0)
         - coalesce(round(mta_tax * 100)::BIGINT, 0)
         - coalesce(round(tip_amount * 100)::BIGINT, 0)
         - coalesce(round(tolls_amount * 100)::BIGINT, 0)
         - coalesce(round(improvement_surcharge * 100)::BIGINT, 0)
         - coalesce(round(congestion_surcharge * 100)::BIGINT, 0)
         - coalesce(round(airport_fee * 100)::BIGINT, 0) AS gap,
         fare_amount IS NULL OR extra IS NULL OR mta_tax IS NULL OR tip_amount IS NULL OR tolls_amount IS NULL OR improvement_surcharge IS NULL OR congestion_surcharge IS NULL OR airport_fee IS NULL AS some_null
  FROM silver
)
SELECT pickup_year, pickup_month, payment_type, count(*) AS trips, count(*) FILTER (gap = 0) AS balanced_trips,
       count(*) FILTER (gap > 0) AS above_trips, count(*) FILTER (gap < 0) AS below_trips,
       count(*) FILTER (some_null) AS null_charge_trips, sum(gap)::DOUBLE / 100 AS total_gap
FROM gaps GROUP BY ALL
