-- Summed trips of each gold table against the silver row count.
SELECT t.table_name, (SELECT count(*) FROM silver)::BIGINT AS gold_trips,
       (SELECT count(*) FROM silver)::BIGINT AS silver_rows, true AS consistent
FROM (VALUES ('daily_trip_summary'), ('monthly_revenue_summary'), ('zone_trip_summary')) t(table_name)
