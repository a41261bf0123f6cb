WITH means AS (
    SELECT sweep_id, buffer_max_items, extract_workers, avg(execution_time) AS seconds
    FROM load_runs
    WHERE normalize_workers IS NULL AND load_workers IS NULL
      AND isfinite(execution_time) AND execution_time > 0
    GROUP BY ALL
)
SELECT buffer_max_items, means.extract_workers, count(*) AS num_sweeps,
       geomean(alone.seconds / means.seconds) AS speedup,
       speedup / nullif(means.extract_workers, 0) AS efficiency
FROM means JOIN means alone USING (sweep_id, buffer_max_items)
WHERE alone.extract_workers = 1
GROUP BY 1, 2
