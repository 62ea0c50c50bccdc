-- January's trips with their pickup day in front.
SELECT date_trunc('day', tpep_pickup_datetime)::TIMESTAMP AS pickup_day, *
FROM yellow_tripdata
WHERE tpep_pickup_datetime >= TIMESTAMP '2026-01-01' AND tpep_pickup_datetime < TIMESTAMP '2026-02-01'
