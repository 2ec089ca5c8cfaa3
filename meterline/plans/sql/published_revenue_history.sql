-- Every version of a published month's trips and revenue, by delivery.
, months AS (
  SELECT year(d)::INTEGER AS y, month(d)::INTEGER AS m
  FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS d)
), again AS (
  SELECT DISTINCT CAST(file_year AS INTEGER) AS y, CAST(file_month AS INTEGER) AS m, delivered_at AS t,
         TRY_CAST(trunc(VendorID) AS INTEGER) AS v, timezone('UTC', tpep_pickup_datetime) AS p, timezone('UTC', tpep_dropoff_datetime) AS d,
         TRY_CAST(trunc(PULocationID) AS INTEGER) AS a, TRY_CAST(trunc(DOLocationID) AS INTEGER) AS b, trip_distance, fare_amount, total_amount
  FROM landing_redeliveries
), valid AS (
  SELECT *, round((floor(epoch(d)) - floor(epoch(p))) / 60.0, 2) AS minutes FROM again
  WHERE year(p) = y AND month(p) = m AND d IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
    AND trip_distance > 0 AND fare_amount >= 0 AND total_amount >= 0
), figures AS (
  SELECT y, m, t, 1 AS revision, count(*) FILTER (minutes > 0 AND minutes <= 1440) AS n,
         sum(round(total_amount * 100)::BIGINT) FILTER (minutes > 0 AND minutes <= 1440) AS cents
  FROM valid GROUP BY ALL
), deliveries AS (
  SELECT y, m, max(l.delivered_at) AS t, 0 AS revision, count(s.n) AS had, max(s.n) AS n, max(s.cents) AS cents
  FROM months LEFT JOIN landing_periods l ON l.period_year = y AND l.period_month = m
  LEFT JOIN (SELECT pickup_year, pickup_month, count(*) AS n, sum(round(total_amount * 100)::BIGINT) AS cents FROM silver GROUP BY ALL) s
    ON s.pickup_year = y AND s.pickup_month = m
  GROUP BY y, m
  UNION ALL
  SELECT DISTINCT r.y, r.m, r.t, 1, 1, f.n, f.cents FROM again r JOIN months USING (y, m)
  LEFT JOIN figures f ON f.y = r.y AND f.m = r.m AND f.t IS NOT DISTINCT FROM r.t
), counted AS (
  SELECT y, m, t, revision, coalesce(n, 0)::BIGINT AS n, coalesce(cents, 0)::BIGINT AS cents FROM deliveries
)
SELECT y AS pickup_year, m AS pickup_month, (row_number() OVER w)::INTEGER AS version, t AS valid_from, lead(t) OVER w AS valid_to,
       n AS total_trips, cents::DOUBLE / 100 AS total_revenue, n - lag(n) OVER w AS trips_change, (cents - lag(cents) OVER w)::DOUBLE / 100 AS revenue_change
FROM counted WINDOW w AS (PARTITION BY y, m ORDER BY t NULLS FIRST, revision)
