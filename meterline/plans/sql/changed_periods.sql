-- Periods whose latest delivery is after the last run (2025-09-01 UTC).
, re AS (
  SELECT file_year AS year, file_month AS month, max(timezone('UTC', delivered_at)) AS re_at
  FROM landing_redeliveries GROUP BY ALL
), joined AS (
  SELECT coalesce(p.period_year, r.year) AS year, coalesce(p.period_month, r.month) AS month,
         timezone('UTC', p.delivered_at) AS first_at, r.re_at
  FROM landing_periods p FULL JOIN re r ON p.period_year = r.year AND p.period_month = r.month
)
SELECT year, month, greatest(first_at, re_at) AS latest_delivery,
       (re_at IS NOT NULL AND re_at = greatest(first_at, re_at)) AS redelivered
FROM joined
WHERE greatest(first_at, re_at) > TIMESTAMP '2025-09-01 00:00:00'
