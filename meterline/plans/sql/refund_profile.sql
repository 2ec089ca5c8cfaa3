-- Refund rows (fare and total negative, no amount positive) per landing file period.
, flagged AS (
  SELECT file_year AS year, file_month AS month, total_amount,
    coalesce(fare_amount < 0 AND total_amount < 0
      AND coalesce(fare_amount <= 0, true) AND coalesce(extra <= 0, true) AND coalesce(mta_tax <= 0, true)
      AND coalesce(tip_amount <= 0, true) AND coalesce(tolls_amount <= 0, true)
      AND coalesce(improvement_surcharge <= 0, true) AND coalesce(total_amount <= 0, true)
      AND coalesce(congestion_surcharge <= 0, true) AND coalesce(airport_fee <= 0, true), false) AS refund,
    coalesce(fare_amount < 0, false) OR coalesce(extra < 0, false) OR coalesce(mta_tax < 0, false)
      OR coalesce(tip_amount < 0, false) OR coalesce(tolls_amount < 0, false)
      OR coalesce(improvement_surcharge < 0, false) OR coalesce(total_amount < 0, false)
      OR coalesce(congestion_surcharge < 0, false) OR coalesce(airport_fee < 0, false) AS some_negative
  FROM typed
)
SELECT year, month, count(*)::BIGINT AS rows, count(*) FILTER (WHERE refund)::BIGINT AS refund_rows,
       coalesce(sum(round(-total_amount * 100)::BIGINT) FILTER (WHERE refund), 0)::DOUBLE / 100 AS refunded_total,
       count(*) FILTER (WHERE some_negative AND NOT refund)::BIGINT AS partial_negative_rows
FROM flagged GROUP BY ALL
