SELECT objectid, locationid, zone, borough, geometry_type, num_rings,
       count(*)::INTEGER AS num_points,
       min(point[1]) AS min_x, min(point[2]) AS min_y, max(point[1]) AS max_x,
       max(point[2]) AS max_y
FROM (SELECT *, len(flatten(coordinates))::INTEGER AS num_rings,
             unnest(flatten(flatten(coordinates))) AS point
      FROM {{zone_shapes}})
GROUP BY ALL
