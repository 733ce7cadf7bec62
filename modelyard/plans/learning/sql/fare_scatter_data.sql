SELECT try_cast(floor(distance_km / 0.5) AS BIGINT) AS distance_cell, try_cast(floor(fare) AS BIGINT) AS fare_cell,
    count(*) OVER cell AS trips, trip_id, pickup_zone, dropoff_zone, distance_km, fare
FROM (SELECT DISTINCT * FROM taxi_trips)
WHERE isfinite(distance_km + fare) AND abs(distance_km) < 1e9 AND abs(fare) < 1e9
WINDOW cell AS (PARTITION BY distance_cell, fare_cell)
QUALIFY trip_id = min(trip_id) OVER cell
