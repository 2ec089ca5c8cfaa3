-- Rows of each landing file per pickup period, NULL periods included.
SELECT file_year, file_month, pickup_year, pickup_month, count(*)::BIGINT AS rows
FROM derived GROUP BY ALL
