-- January's trips per pickup day and zone.
SELECT date_trunc('day', tpep_pickup_datetime)::TIMESTAMP AS pickup_day, pickup_zone, count(*) AS trips,
    coalesce(sum(passenger_count), 0)::BIGINT AS passengers,
    coalesce(sum(total_amount) FILTER (isfinite(total_amount) AND total_amount > 0), 0) AS revenue,
    count(*) FILTER (total_amount < 0) AS refunded_trips,
    avg(trip_distance) FILTER (isfinite(trip_distance) AND trip_distance > 0) AS mean_distance
FROM yellow_tripdata
WHERE tpep_pickup_datetime >= TIMESTAMP '2026-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-02-01'
GROUP BY ALL
