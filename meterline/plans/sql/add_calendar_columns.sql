-- Pickup and dropoff dates and the pickup day of every typed landing row.
SELECT pickup_datetime, dropoff_datetime, pickup_date, dropoff_date, pickup_day FROM derived
