SELECT zone, borough, the_geom AS geometry, count(*) AS num_trips,
       max(tpep_pickup_datetime) AS last_pickup
FROM raw_trips JOIN raw_zones ON pulocationid = locationid
WHERE borough IS NOT NULL AND the_geom IS NOT NULL
GROUP BY ALL
