WITH mentions AS (
    SELECT pulocationid AS zone_id, 'pickup' AS place, NULL AS borough FROM raw_trips
    UNION ALL SELECT dolocationid, 'dropoff', NULL FROM raw_trips
    UNION ALL SELECT locationid, 'zone', borough FROM raw_zones WHERE locationid IS NOT NULL
)
SELECT zone_id, count(*) FILTER (place = 'pickup') AS num_pickups,
       count(*) FILTER (place = 'dropoff') AS num_dropoffs,
       count(*) FILTER (place = 'zone') AS num_zone_rows, count(DISTINCT borough) AS num_boroughs,
       CASE WHEN num_zone_rows = 0 THEN 'unknown' WHEN num_zone_rows > 1 THEN 'repeated'
            WHEN count(*) = 1 THEN 'unused' ELSE 'ok' END AS status,
       if(status = 'repeated', num_pickups * (num_zone_rows - 1), 0) AS extra_pickups
FROM mentions
GROUP BY zone_id
