-- Trips, exact revenue and revenue share per period and pickup borough.
, g AS (
  SELECT pickup_year, pickup_month, pickup_borough, count(*)::BIGINT AS total_trips,
         sum(total_c)::HUGEINT AS s
  FROM measured GROUP BY ALL
)
SELECT pickup_year, pickup_month, pickup_borough, total_trips,
       s::DOUBLE / 100 AS total_revenue,
       ((2 * s * 10000 + sum(s) OVER (PARTITION BY pickup_year, pickup_month))
         // (2 * sum(s) OVER (PARTITION BY pickup_year, pickup_month)))::DOUBLE / 10000 AS revenue_share
FROM g
