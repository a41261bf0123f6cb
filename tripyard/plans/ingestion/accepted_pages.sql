SELECT *
FROM api_responses
WHERE status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY'
QUALIFY row_number() OVER (PARTITION BY load_id, url ORDER BY response_id) = 1
