-- Trips, trip share, exact revenue and exact mean tip per period and payment type.
, g AS (
  SELECT pickup_year, pickup_month, payment_type, count(*)::BIGINT AS total_trips,
         sum(total_c)::HUGEINT AS rev, sum(round(tip_amount * 100)::BIGINT)::HUGEINT AS tip_s,
         count(tip_amount) AS tip_n
  FROM measured GROUP BY ALL
)
SELECT pickup_year, pickup_month, payment_type, total_trips,
       ((2 * total_trips * 10000 + sum(total_trips) OVER (PARTITION BY pickup_year, pickup_month))
         // (2 * sum(total_trips) OVER (PARTITION BY pickup_year, pickup_month)))::DOUBLE / 10000 AS trip_share,
       rev::DOUBLE / 100 AS total_revenue,
       CASE WHEN tip_n > 0 THEN (sign(tip_s) * ((2 * abs(tip_s) + tip_n) // (2 * tip_n)))::DOUBLE / 100 END
         AS avg_tip_amount
FROM g
