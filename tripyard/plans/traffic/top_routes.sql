SELECT period, borough,
       (row_number() OVER (PARTITION BY period, borough
                           ORDER BY count(*) DESC, pulocationid, dolocationid))::INTEGER
                               AS route_rank,
       pulocationid AS pickup_zone_id, dolocationid AS dropoff_zone_id, count(*) AS num_trips
FROM {{trip_facts}} JOIN {{zone_boroughs}} ON pulocationid = zone_id
WHERE period IS NOT NULL AND dolocationid IS NOT NULL AND borough IS NOT NULL
GROUP BY period, borough, pulocationid, dolocationid
QUALIFY route_rank <= 10
