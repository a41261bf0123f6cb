-- Every value within the records, with its path as written and its place in the tables.
WITH RECURSIVE nodes AS (
    SELECT load_id, resource, response_id, record_index, '' AS path, resource AS table_name,
           NULL::VARCHAR AS column_name, []::BIGINT[] AS positions, record AS node
    FROM {{page_records}}
    UNION ALL
    SELECT load_id, resource, response_id, record_index, path || coalesce('.' || key, '[]'),
           if(key IS NULL, table_name || '__' || coalesce(column_name, 'list'), table_name),
           coalesce(column_name || '__', '') || regexp_replace(
               lower(regexp_replace(key, '([a-z0-9])([A-Z])', '\1_\2', 'g')), '[^a-z0-9]', '_',
               'g'),
           if(key IS NULL, list_append(positions, place - 1), positions), child
    FROM (SELECT *, unnest(children) AS child, generate_subscripts(children, 1) AS place,
                 unnest(json_keys(node)) AS key
          FROM (SELECT *, json_extract(node, '$.*') || json_extract(node, '$[*]') AS children
                FROM nodes))
)
SELECT *,
       CASE WHEN json_type(node) LIKE '%BIGINT' AND TRY_CAST(node ->> '$' AS BIGINT) IS NOT NULL
                 THEN 'bigint'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'double'
            WHEN json_type(node) = 'BOOLEAN' THEN 'bool'
            WHEN strftime(try_strptime(node ->> '$', '%Y-%m-%dT%H:%M:%S.%gZ'),
                          '%Y-%m-%dT%H:%M:%S.%gZ') = (node ->> '$') THEN 'timestamp'
            WHEN json_type(node) = 'VARCHAR' THEN 'text' END AS kind
FROM nodes
