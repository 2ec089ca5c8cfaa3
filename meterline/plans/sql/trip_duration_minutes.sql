-- Duration in minutes of every typed landing row.
SELECT pickup_datetime, dropoff_datetime, trip_duration_minutes FROM derived
