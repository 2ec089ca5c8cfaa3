-- Per published silver period: rows and checks passed and failed.
SELECT c.year::BIGINT AS year, c.month::BIGINT AS month, c.row_count::BIGINT AS row_count,
       CASE WHEN count(*) FILTER (WHERE r.status = 'FAIL') = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       count(*)::BIGINT AS total_checks,
       count(*) FILTER (WHERE r.status = 'PASS')::BIGINT AS passed_checks,
       count(*) FILTER (WHERE r.status = 'FAIL')::BIGINT AS failed_checks
FROM silver_counts c JOIN silver_rule_results r ON r.year = c.year AND r.month = c.month
GROUP BY c.year, c.month, c.row_count
