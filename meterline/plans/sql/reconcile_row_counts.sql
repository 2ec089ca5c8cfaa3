-- Bronze rows (in-period landing rows) against silver rows per published period.
, periods AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
  FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(d)
), b AS (
  SELECT file_year AS year, file_month AS month, count(*) AS n FROM derived
  WHERE pickup_year = file_year AND pickup_month = file_month GROUP BY ALL
), s AS (
  SELECT pickup_year AS year, pickup_month AS month, count(*) AS n FROM dedup GROUP BY ALL
)
SELECT p.year, p.month, coalesce(b.n, 0)::BIGINT AS bronze_rows, coalesce(s.n, 0)::BIGINT AS silver_rows,
       (coalesce(b.n, 0) - coalesce(s.n, 0))::BIGINT AS rejected_rows
FROM periods p LEFT JOIN b USING (year, month) LEFT JOIN s USING (year, month)
