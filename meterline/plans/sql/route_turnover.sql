-- Routes gained and lost per published month against the month before. Months are numbered.
, months AS (
  SELECT year(d)::INTEGER AS pickup_year, month(d)::INTEGER AS pickup_month, year(d) * 12 + month(d) AS m
  FROM (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS d)
), routes AS (
  SELECT pickup_year * 12 + pickup_month AS m, pickup_location_id AS a, dropoff_location_id AS b, count(*) AS n
  FROM silver GROUP BY ALL
), gained AS (
  SELECT m, count(*) AS gained_routes, sum(n) AS gained_trips
  FROM routes r WHERE NOT EXISTS (SELECT 1 FROM routes o WHERE o.m = r.m - 1 AND o.a = r.a AND o.b = r.b) GROUP BY m
), lost AS (
  SELECT m + 1 AS m, count(*) AS lost_routes, sum(n) AS lost_trips
  FROM routes r WHERE NOT EXISTS (SELECT 1 FROM routes o WHERE o.m = r.m + 1 AND o.a = r.a AND o.b = r.b) GROUP BY ALL
), here AS (
  SELECT m, sum(n) AS trips, count(*) AS routes FROM routes GROUP BY m
)
SELECT pickup_year, pickup_month, coalesce(trips, 0)::BIGINT AS trips, coalesce(routes, 0)::BIGINT AS routes,
       CASE WHEN m > 2023 * 12 + 1 THEN coalesce(gained_routes, 0)::BIGINT END AS gained_routes,
       CASE WHEN m > 2023 * 12 + 1 THEN coalesce(lost_routes, 0)::BIGINT END AS lost_routes,
       CASE WHEN m > 2023 * 12 + 1 THEN coalesce(gained_trips, 0)::BIGINT END AS gained_trips,
       CASE WHEN m > 2023 * 12 + 1 THEN coalesce(lost_trips, 0)::BIGINT END AS lost_trips
FROM months LEFT JOIN here USING (m) LEFT JOIN gained USING (m) LEFT JOIN lost USING (m)
