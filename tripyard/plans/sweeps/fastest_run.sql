SELECT sweep_id, run_index, extract_workers, normalize_workers, load_workers, buffer_max_items,
       execution_time, count(*) OVER (PARTITION BY sweep_id) AS num_tied
FROM {{marked_runs}}
WHERE is_fastest
QUALIFY row_number() OVER (PARTITION BY sweep_id ORDER BY run_index) = 1
