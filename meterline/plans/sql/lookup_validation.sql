-- Checks of the zone lookup: NULL ids, repeated ids, ids sharing all names.
, ids AS (SELECT LocationID, count(*) AS n FROM taxi_zones GROUP BY ALL
), shared AS (
  SELECT count(DISTINCT LocationID) AS k FROM taxi_zones
  WHERE LocationID IS NOT NULL AND Borough IS NOT NULL AND Zone IS NOT NULL AND service_zone IS NOT NULL
  GROUP BY Borough, Zone, service_zone
), checks AS (
  SELECT 'location_id_not_null' AS check_name, coalesce(sum(n) FILTER (WHERE LocationID IS NULL), 0) AS failed,
         true AS blocking FROM ids
  UNION ALL
  SELECT 'location_id_unique', coalesce(sum(n - 1) FILTER (WHERE LocationID IS NOT NULL AND n > 1), 0), true FROM ids
  UNION ALL
  SELECT 'names_shared', coalesce(sum(k) FILTER (WHERE k > 1), 0), false FROM shared
)
SELECT check_name, failed::BIGINT AS failed_count, CASE WHEN failed > 0 THEN 'FAIL' ELSE 'PASS' END AS status, blocking
FROM checks
