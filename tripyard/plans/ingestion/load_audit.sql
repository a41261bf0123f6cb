WITH expected AS (
    SELECT load_id, unnest(['launches', 'rockets', 'crew', 'payloads']) AS table_name,
           unnest(['launches', 'rockets', 'crew', 'launches']) AS resource
    FROM (SELECT DISTINCT load_id FROM api_responses)
), counted AS (
    SELECT load_id, table_name,
           coalesce(if(table_name = 'payloads', payloads, records), 0)::BIGINT AS num_rows,
           coalesce(tried, 0) AS num_urls, coalesce(failed, 0) AS num_failed_urls,
           num_rows > 0 AND num_failed_urls = 0 AS table_ok
    FROM expected
    LEFT JOIN (SELECT load_id, resource, count(*) AS records,
                      sum(json_array_length(record, '$.payloads')) AS payloads
               FROM {{page_records}} GROUP BY ALL) USING (load_id, resource)
    LEFT JOIN (SELECT load_id, resource, count(DISTINCT url) AS tried
               FROM api_responses GROUP BY ALL) USING (load_id, resource)
    LEFT JOIN (SELECT load_id, resource, count(*) AS failed
               FROM {{failed_urls}} GROUP BY ALL) USING (load_id, resource)
)
SELECT *, bool_and(table_ok) OVER (PARTITION BY load_id) AS load_ok FROM counted
