WITH table_rows AS (
    SELECT * FROM {{record_nodes}} ANTI JOIN {{failed_urls}} USING (load_id)
    WHERE column_name IS NULL
)
SELECT load_id, table_name, count(*) AS num_rows FROM table_rows GROUP BY ALL
UNION ALL
SELECT load_id, 'payloads', count(*)
FROM table_rows
WHERE resource = 'launches' AND path = '.payloads[]'
GROUP BY load_id
