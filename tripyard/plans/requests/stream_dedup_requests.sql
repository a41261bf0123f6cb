SELECT DISTINCT filename, mtime,
       'adhoc_request_' || filename || '_'
       || regexp_replace(rtrim((epoch_us(mtime) * 0.000001)::VARCHAR, '0'), '\.$', '.0') AS run_key
FROM {{request_entries}}
