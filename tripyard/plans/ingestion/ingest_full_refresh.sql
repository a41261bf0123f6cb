WITH latest AS (SELECT max(load_id) AS id
      FROM api_responses ANTI JOIN {{failed_urls}} USING (load_id)),
records AS (SELECT * FROM {{page_records}} ANTI JOIN {{failed_urls}} USING (load_id)),
sizes AS (
    SELECT resource, NULL AS list_field, load_id, 1 AS size FROM records
    UNION ALL
    SELECT resource, unnest(json_keys(record)), load_id, unnest(json_array_length(record, '$.*'))
    FROM records
)
SELECT resource, list_field, latest.id AS load_id,
       sum(if(sizes.load_id = latest.id, size, 0))::BIGINT AS num_rows
FROM sizes, latest
WHERE size > 0
GROUP BY 1, 2, 3
