-- The zone rows with readable WKT. With each point reduced to "p", the outline is easy to check.
WITH outlined AS (
    SELECT *, '([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:e[+-]?[0-9]+)?)' AS number,
           regexp_replace(regexp_replace(lower(the_geom), number || '\s+' || number, '["\1","\2"]',
               'g'),
                          '\s*([(),])\s*', '\1', 'g') AS listed,
           regexp_replace(listed, '\["[^"]+","[^"]+"\]', 'P', 'g') AS outline,
           translate(regexp_extract(listed, '\(.*'), '()', '[]') AS nested,
           '\(\(P(,P)*\)(,\(P(,P)*\))*\)' AS polygon,
           CASE WHEN regexp_full_match(outline, '\s*polygon' || polygon) THEN 'Polygon'
                WHEN regexp_full_match(outline, format('\s*multipolygon\({0}(,{0})*\)', polygon))
                THEN 'MultiPolygon' END AS geometry_type
    FROM raw_zones
)
SELECT objectid, locationid, zone, borough, the_geom, geometry_type,
       TRY_CAST(TRY_CAST(if(geometry_type = 'Polygon', '[' || nested || ']', nested) AS JSON)
                AS VARCHAR[][][][])::DOUBLE[][][][] AS coordinates
FROM outlined
WHERE geometry_type IS NOT NULL
