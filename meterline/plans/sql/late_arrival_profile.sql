-- Per landing file period: in-period, late, stray and NULL-pickup rows.
SELECT file_year AS year, file_month AS month, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE pickup_year = file_year AND pickup_month = file_month)::BIGINT AS in_period,
  count(*) FILTER (WHERE date_trunc('month', pickup_datetime)
                   = make_date(file_year, file_month, 1) - INTERVAL 1 MONTH)::BIGINT AS late_prev_month,
  count(*) FILTER (WHERE pickup_datetime IS NOT NULL
                   AND NOT (pickup_year = file_year AND pickup_month = file_month)
                   AND date_trunc('month', pickup_datetime)
                       <> make_date(file_year, file_month, 1) - INTERVAL 1 MONTH)::BIGINT AS other_period,
  count(*) FILTER (WHERE pickup_datetime IS NULL)::BIGINT AS null_pickup,
  max(epoch(make_date(file_year, file_month, 1)::TIMESTAMP) - epoch(pickup_datetime))
    FILTER (WHERE date_trunc('month', pickup_datetime)
            = make_date(file_year, file_month, 1) - INTERVAL 1 MONTH) / 3600.0 AS max_late_hours
FROM derived GROUP BY ALL
