WITH filled AS (
    SELECT resource, load_id, column_name, count(DISTINCT (response_id, record_index)) AS n
    FROM {{record_nodes}}
    WHERE kind IS NOT NULL AND positions = []
    GROUP BY ALL
)
SELECT resource, load_id, column_name, first_load_id, coalesce(n, 0) AS num_filled,
       CASE WHEN load_id = first_load_id THEN 'added' WHEN n > 0 THEN 'kept' ELSE 'absent' END
           AS state
FROM (SELECT DISTINCT resource, load_id FROM {{page_records}})
JOIN (SELECT resource, column_name, min(load_id) AS first_load_id FROM filled GROUP BY ALL)
     USING (resource)
LEFT JOIN filled USING (resource, load_id, column_name)
WHERE load_id >= first_load_id
