-- The most trips under way at once per date: at each start, count the trips that cover it.
, spans AS (
  SELECT pickup_datetime AS a, dropoff_datetime AS b,
         unnest(range(date_trunc('day', pickup_datetime)::TIMESTAMP, dropoff_datetime::TIMESTAMP, INTERVAL 1 DAY)) AS day
  FROM silver
), parts AS (
  SELECT day::DATE AS trip_date, greatest(a::TIMESTAMP, day) AS a, least(b::TIMESTAMP, day + INTERVAL 1 DAY) AS b FROM spans
), counted AS (
  SELECT s.trip_date, s.a, count(*) AS n
  FROM (SELECT DISTINCT trip_date, a FROM parts) s JOIN parts p ON p.trip_date = s.trip_date AND p.a <= s.a AND p.b > s.a
  GROUP BY ALL
), peaks AS (SELECT trip_date, max(n) AS peak_trips, arg_min(a, (-n, a)) AS peak_at FROM counted GROUP BY ALL)
SELECT trip_date, peak_trips, peak_at, (SELECT count(*) FROM parts p WHERE p.trip_date = peaks.trip_date) AS trips_under_way
FROM peaks
