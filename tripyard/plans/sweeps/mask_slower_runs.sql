SELECT run_index, sweep_id, is_fastest, if(is_fastest, extract_workers, NULL) AS extract_workers,
       if(is_fastest, normalize_workers, NULL) AS normalize_workers,
       if(is_fastest, load_workers, NULL) AS load_workers,
       if(is_fastest, execution_time, NULL) AS execution_time
FROM {{marked_runs}}
