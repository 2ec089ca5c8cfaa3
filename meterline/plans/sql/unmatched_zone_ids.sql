-- Location ids used by silver trips in each role that the lookup lacks.
SELECT 'pickup' AS role, pickup_location_id AS location_id, count(*)::BIGINT AS trips
FROM dedup WHERE pickup_location_id NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY ALL
UNION ALL
SELECT 'dropoff' AS role, dropoff_location_id AS location_id, count(*)::BIGINT AS trips
FROM dedup WHERE dropoff_location_id NOT IN (SELECT LocationID FROM taxi_zones) GROUP BY ALL
