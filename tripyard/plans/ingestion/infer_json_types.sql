SELECT resource, path[2:] AS path,
       first(kind ORDER BY load_id, response_id, record_index, positions) AS column_type,
       count(*) FILTER (kind = 'bigint') AS num_bigint,
       count(*) FILTER (kind = 'double') AS num_double,
       count(*) FILTER (kind = 'bool') AS num_bool,
       count(*) FILTER (kind = 'timestamp') AS num_timestamp,
       count(*) FILTER (kind = 'text') AS num_text
FROM {{record_nodes}}
WHERE kind IS NOT NULL
GROUP BY ALL
