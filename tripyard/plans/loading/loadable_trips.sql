-- The rows of both deliveries that fit the trips table, with the delivery that each came in.
SELECT vendorid::INTEGER AS vendor_id, pulocationid::INTEGER AS pickup_zone_id,
       dolocationid::INTEGER AS dropoff_zone_id, ratecodeid AS rate_code_id,
       payment_type::INTEGER AS payment_type, tpep_dropoff_datetime AS dropoff_datetime,
       tpep_pickup_datetime AS pickup_datetime, trip_distance, passenger_count, total_amount,
       file_month AS partition_date, is_reissued
FROM (SELECT *, false AS is_reissued FROM raw_trips UNION ALL SELECT *, true FROM reissued_trips)
WHERE least(vendorid, pulocationid, dolocationid, payment_type, 0) >= -2147483648
  AND greatest(vendorid, pulocationid, dolocationid, payment_type, 0) <= 2147483647
