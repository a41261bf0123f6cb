SELECT objectid,
       CASE WHEN raw_zones.the_geom IS NULL THEN 'missing'
            WHEN geometry_type IS NULL THEN 'rejected' ELSE 'ok' END AS status,
       geometry_type, coordinates, len(coordinates)::INTEGER AS num_polygons,
       len(flatten(coordinates))::INTEGER AS num_rings,
       len(flatten(flatten(coordinates)))::INTEGER AS num_points
FROM raw_zones LEFT JOIN {{zone_shapes}} USING (objectid)
