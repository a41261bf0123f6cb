SELECT zone, borough, geometry, count(*) AS num_trips
FROM {{reload_trip_months}} trips JOIN {{load_zones}} zones ON pickup_zone_id = zone_id
WHERE borough = 'Manhattan' AND geometry IS NOT NULL
  AND partition_date IN ('2023-01', '2023-02', '2023-03')
GROUP BY ALL
