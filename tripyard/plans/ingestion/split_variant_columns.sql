SELECT response_id, record_index,
       (max(text) FILTER (path = '.flight_number' AND kind = 'bigint'))::BIGINT AS flight_number,
       (max(text) FILTER (path = '.flight_number' AND kind = 'double'))::DOUBLE
           AS flight_number__v_double,
       max(text) FILTER (path = '.flight_number' AND kind IN ('text', 'timestamp'))
           AS flight_number__v_text,
       (max(text) FILTER (path = '.flight_number' AND kind = 'bool'))::BOOLEAN
           AS flight_number__v_bool,
       (max(text) FILTER (path = '.success' AND kind = 'bool'))::BOOLEAN AS success,
       max(text) FILTER (path = '.success' AND kind IN ('text', 'timestamp')) AS success__v_text,
       (max(text) FILTER (path = '.date_utc' AND kind = 'timestamp'))::TIMESTAMP AS date_utc,
       max(text) FILTER (path = '.date_utc' AND kind = 'text') AS date_utc__v_text
FROM (SELECT *, node ->> '$' AS text FROM {{record_nodes}})
WHERE resource = 'launches'
GROUP BY ALL
