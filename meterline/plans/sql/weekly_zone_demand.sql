-- Trips per zone, weekday and hour of 2023 to 2025, quiet hours included.
, calendar AS (
  SELECT isodow(d)::INTEGER AS weekday, count(*) AS dates
  FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY) t(d) GROUP BY ALL
), per_date AS (
  SELECT pickup_location_id, pickup_date, hour(pickup_datetime) AS hour, count(*) AS n
  FROM silver WHERE pickup_year BETWEEN 2023 AND 2025 GROUP BY ALL
), ids AS (SELECT DISTINCT LocationID FROM taxi_zones WHERE LocationID IS NOT NULL)
SELECT LocationID AS location_id, weekday, h.hour::INTEGER AS hour, coalesce(sum(n), 0)::BIGINT AS trips,
       coalesce(sum(n), 0) / any_value(dates) AS mean_trips, coalesce(max(n), 0) AS max_trips
FROM ids, calendar, range(24) h(hour)
LEFT JOIN per_date ON pickup_location_id = LocationID AND isodow(pickup_date) = weekday AND per_date.hour = h.hour
GROUP BY ALL
