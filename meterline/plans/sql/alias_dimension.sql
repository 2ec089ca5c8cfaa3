-- The zone lookup in the pickup and the dropoff role, stacked.
SELECT 'pickup' AS role, LocationID AS location_id, Borough AS borough, Zone AS zone, service_zone FROM taxi_zones
UNION ALL
SELECT 'dropoff', LocationID, Borough, Zone, service_zone FROM taxi_zones
