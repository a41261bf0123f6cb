SELECT file_month,
       CASE WHEN tpep_pickup_datetime IS NULL OR tpep_dropoff_datetime IS NULL THEN 'missing_time'
            WHEN tpep_dropoff_datetime < tpep_pickup_datetime THEN 'negative_duration'
            WHEN strftime(tpep_pickup_datetime, '%Y-%m') <> file_month THEN 'outside_file_month'
            WHEN locationid IS NULL THEN 'unknown_zone'
            WHEN isfinite(trip_distance) AND trip_distance >= 0
                 AND isfinite(total_amount) AND total_amount >= 0 THEN 'ok'
            ELSE 'bad_measure' END AS verdict,
       count(*) AS num_trips
FROM raw_trips LEFT JOIN (SELECT DISTINCT locationid FROM raw_zones) ON pulocationid = locationid
GROUP BY ALL
