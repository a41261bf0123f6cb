-- The records of all pages, with their id and name where these are strings.
SELECT *, if(json_type(record, '$.id') = 'VARCHAR', record ->> '$.id', NULL) AS id,
       if(json_type(record, '$.name') = 'VARCHAR', record ->> '$.name', NULL) AS name
FROM (SELECT load_id, resource, response_id,
             (generate_subscripts(elements, 1) - 1)::INTEGER AS record_index,
             unnest(elements) AS record
      FROM (SELECT *, json_extract(body, '$[*]') AS elements FROM {{accepted_pages}}))
WHERE json_type(record) = 'OBJECT'
