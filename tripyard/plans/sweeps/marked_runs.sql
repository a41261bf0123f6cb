SELECT *, coalesce(execution_time = min(execution_time) FILTER (NOT isnan(execution_time))
                                    OVER (PARTITION BY sweep_id), false) AS is_fastest
FROM load_runs
