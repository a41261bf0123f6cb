WITH split AS (
    SELECT line_no,
           list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM zone_csv_lines
    WHERE regexp_full_match(line || ',', '(?:(?:"(?:[^"]|"")*"|[^",]*),)+')
), named AS (
    SELECT *, first(fields) OVER (ORDER BY line_no) AS header FROM split
), picked AS (
    SELECT fields[list_position(header, 'LocationID')] AS id,
           fields[list_position(header, 'zone')] AS zone,
           fields[list_position(header, 'borough')] AS borough,
           fields[list_position(header, 'the_geom')] AS geometry
    FROM named
    WHERE len(fields) = len(header)
)
SELECT TRY_CAST(id AS BIGINT) AS zone_id, zone, borough, geometry
FROM picked
WHERE id IS NULL OR (regexp_full_match(id, '[+-]?[0-9]+') AND TRY_CAST(id AS BIGINT) IS NOT NULL)
