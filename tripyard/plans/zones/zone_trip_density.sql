WITH polygons AS (
    SELECT zone_id, unnest(coordinates) AS rings
    FROM (SELECT DISTINCT locationid AS zone_id, the_geom, coordinates FROM {{zone_shapes}})
    WHERE zone_id IS NOT NULL
), rings AS MATERIALIZED (
    SELECT *, row_number() OVER () AS ring_id
    FROM (SELECT zone_id, unnest(rings) AS ring, generate_subscripts(rings, 1) AS n FROM polygons)
), ring_areas AS (
    SELECT zone_id, if(n = 1, 1, -1) * abs(sum((b[1] - a[1]) * (a[2] + b[2] - 2 * base))) / 2
               AS area
    FROM (SELECT zone_id, ring_id, n, ring[1][2] AS base, unnest(ring) AS a,
                 unnest(ring[2:] || ring[:1]) AS b FROM rings)
    GROUP BY zone_id, ring_id, n
)
SELECT *, if(area_km2 > 0, num_trips / area_km2, NULL) AS trips_per_km2
FROM (SELECT zone_id, sum(area) * 84.3 * 111.2 AS area_km2,
             (SELECT count(*) FROM raw_trips WHERE pulocationid = zone_id) AS num_trips
      FROM ring_areas GROUP BY zone_id)
