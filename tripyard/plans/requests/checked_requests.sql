-- Each request once, with its fields as written and the first reason to reject it.
WITH documents AS (
    SELECT *, if(json_type(TRY_CAST(body AS JSON)) = 'OBJECT', TRY_CAST(body AS JSON), NULL)
               AS document
    FROM {{request_entries}}
    QUALIFY row_number() OVER (PARTITION BY filename, mtime ORDER BY poll_id) = 1
), members AS (
    SELECT *, list_reverse(json_keys(document)) AS keys,
           list_transform(list_reverse(json_extract(document, '$.*')),
                          lambda v: if(json_type(v) = 'VARCHAR', v ->> '$', NULL)) AS texts
    FROM documents
)
SELECT poll_id, filename, mtime,
       if(list_contains(keys, 'filename'), texts[list_position(keys, 'filename')], filename)
           AS name,
       texts[list_position(keys, 'borough')] AS borough,
       texts[list_position(keys, 'start_date')] AS start_text,
       texts[list_position(keys, 'end_date')] AS end_text,
       TRY_CAST(start_text AS DATE) AS start_date, TRY_CAST(end_text AS DATE) AS end_date,
       CASE WHEN document IS NULL THEN 'bad_json'
            WHEN name || borough || start_text || end_text IS NULL THEN 'bad_field'
            WHEN start_date IS NULL OR end_date IS NULL
                 OR NOT regexp_full_match(start_text || ' ' || end_text || ' ',
                     '(\d{4}-\d\d-\d\d ){2}')
                 THEN 'bad_date'
            WHEN borough NOT IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island')
                 THEN 'bad_borough' END AS reason
FROM members
