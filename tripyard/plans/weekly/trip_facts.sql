-- Trips with exact measures that are 0 unless finite, and their place in the calendar.
SELECT file_month, vendorid, pulocationid, dolocationid, payment_type,
       tpep_pickup_datetime AS pickup, tpep_dropoff_datetime AS dropoff,
       pickup >= '2023-01-01' AND pickup < '2023-04-01' AS in_calendar,
       CASE WHEN pickup >= '2023-01-01' AND pickup < '2023-03-26'
            THEN (pickup::DATE - dayofweek(pickup)::INTEGER)::VARCHAR END AS period,
       (epoch_us(dropoff) - epoch_us(pickup)) // 1000000 AS seconds,
       coalesce(TRY_CAST(total_amount AS DECIMAL(30, 6)), 0) AS amount,
       coalesce(TRY_CAST(trip_distance AS DECIMAL(30, 6)), 0) AS distance,
       coalesce(TRY_CAST(passenger_count AS DECIMAL(30, 6)), 0) AS passengers
FROM raw_trips
