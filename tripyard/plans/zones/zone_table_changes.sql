WITH old_zones AS (SELECT locationid AS zone_id, zone, borough, the_geom FROM raw_zones),
new_zones AS (SELECT * FROM {{load_zones}}),
differing AS (
    SELECT DISTINCT zone_id AS id
    FROM ((FROM old_zones EXCEPT FROM new_zones) UNION ALL (FROM new_zones EXCEPT FROM old_zones))
    WHERE zone_id IS NOT NULL
)
SELECT id AS zone_id,
       CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END
           AS change,
       old_rows, new_rows, num_trips
FROM (SELECT id, (SELECT count(*) FROM old_zones WHERE zone_id = id) AS old_rows,
             (SELECT count(*) FROM new_zones WHERE zone_id = id) AS new_rows,
             (SELECT count(*) FROM raw_trips WHERE pulocationid = id) AS num_trips
      FROM differing)
