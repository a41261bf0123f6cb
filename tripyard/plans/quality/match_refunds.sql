SELECT *, least(num_charges, num_refunds) AS num_matched,
       greatest(num_refunds - num_charges, 0) AS num_unmatched
FROM (SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
             abs(total_amount) AS amount, count(*) FILTER (total_amount > 0) AS num_charges,
             count(*) FILTER (total_amount < 0) AS num_refunds
      FROM raw_trips
      WHERE tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
        AND isfinite(total_amount)
      GROUP BY ALL)
WHERE num_refunds > 0
