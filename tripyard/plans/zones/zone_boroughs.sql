SELECT locationid AS zone_id, borough
FROM raw_zones
WHERE locationid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY locationid ORDER BY objectid) = 1
