SELECT load_id, if(json_type(payload) = 'VARCHAR', payload ->> '$', NULL) AS id, launch_id,
       flight_number
FROM (SELECT load_id, unnest(payloads) AS payload, id AS launch_id, flight_number
      FROM {{launch_records}})
