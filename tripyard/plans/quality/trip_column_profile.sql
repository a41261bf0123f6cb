WITH cells AS (
    SELECT file_month,
           unnest(['vendorid', 'pulocationid', 'dolocationid', 'ratecodeid', 'payment_type',
                   'tpep_dropoff_datetime', 'tpep_pickup_datetime', 'trip_distance',
                   'passenger_count', 'total_amount']) AS column_name,
           unnest([vendorid, pulocationid, dolocationid, ratecodeid, payment_type,
                   epoch(tpep_dropoff_datetime), epoch(tpep_pickup_datetime), trip_distance,
                   passenger_count, total_amount]::DOUBLE[]) AS value
    FROM raw_trips
)
SELECT file_month, column_name, count(*) AS num_rows, count(*) - count(value) AS num_null,
       count(*) FILTER (NOT isfinite(value)) AS num_not_finite,
       count(DISTINCT value) FILTER (isfinite(value)) AS num_distinct,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value
FROM cells
GROUP BY ALL
