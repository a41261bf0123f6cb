SELECT sweep_id, extract_workers,
       avg(seconds) FILTER (buffer_max_items = 1) AS buffer_1,
       avg(seconds) FILTER (buffer_max_items = 200) AS buffer_200,
       avg(seconds) FILTER (buffer_max_items = 5000) AS buffer_5000,
       avg(seconds) FILTER (buffer_max_items = 10000) AS buffer_10000
FROM (SELECT *, if(isfinite(execution_time), execution_time, NULL) AS seconds FROM load_runs)
WHERE normalize_workers IS NULL AND load_workers IS NULL
GROUP BY ALL
