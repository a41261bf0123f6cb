SELECT response_id, record_index, table_name,
       coalesce(array_to_string(positions, '.'), '') AS list_path,
       coalesce(column_name, 'value') AS column_name,
       if(kind IN ('text', 'timestamp'), node ->> '$', NULL) AS text_value,
       if(kind IN ('bigint', 'double'), TRY_CAST(node AS DOUBLE), NULL) AS number_value,
       if(kind = 'bool', TRY_CAST(node AS BOOLEAN), NULL) AS bool_value
FROM {{record_nodes}}
WHERE kind IS NOT NULL
