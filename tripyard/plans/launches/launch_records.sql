-- The launch records of all pages, with each main field where it has the expected kind.
SELECT load_id, response_id, record_index, id, name,
       if(json_type(record, '$.flight_number') LIKE '%BIGINT',
          TRY_CAST(record ->> '$.flight_number' AS BIGINT), NULL) AS flight_number,
       if(json_type(record, '$.date_utc') = 'VARCHAR', record ->> '$.date_utc', NULL) AS date_utc,
       if(json_type(record, '$.upcoming') = 'BOOLEAN', (record ->> '$.upcoming') = 'true', NULL)
           AS upcoming,
       if(json_type(record, '$.success') = 'BOOLEAN', (record ->> '$.success') = 'true', NULL)
           AS success,
       if(json_type(record, '$.payloads') = 'ARRAY', json_extract(record, '$.payloads[*]'), NULL)
           AS payloads
FROM {{page_records}}
WHERE resource = 'launches'
