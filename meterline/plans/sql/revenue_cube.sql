-- All totals and subtotals of silver trips by month, pickup borough and payment type.
SELECT pickup_year, pickup_month, pickup_borough, payment_type,
       grouping(pickup_year) = 1 AS all_months, grouping(pickup_borough) = 1 AS all_boroughs,
       grouping(payment_type) = 1 AS all_payment_types,
       count(*)::BIGINT AS total_trips, sum(round(total_amount * 100)::BIGINT)::DOUBLE / 100 AS total_revenue,
       ((2 * sum(round(total_amount * 100)::BIGINT) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_total_amount,
       ((2 * sum(round(trip_duration_minutes * 100)::BIGINT) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_trip_duration_minutes
FROM silver
GROUP BY GROUPING SETS (
  (pickup_year, pickup_month, pickup_borough, payment_type), (pickup_year, pickup_month, pickup_borough),
  (pickup_year, pickup_month, payment_type), (pickup_borough, payment_type),
  (pickup_year, pickup_month), (pickup_borough), (payment_type), ())
