SELECT *, (row_number() OVER flights)::INTEGER AS flight_no,
       lag(launch_id) OVER flights AS previous_launch_id,
       (launched_at::DATE - lag(launched_at::DATE) OVER flights)::INTEGER AS turnaround_days
FROM (SELECT DISTINCT unnest(cores).core AS core_id, id AS launch_id, launched_at
      FROM {{dated_launches}}
      WHERE upcoming IS NOT TRUE AND launched_at IS NOT NULL)
WHERE core_id IS NOT NULL
WINDOW flights AS (PARTITION BY core_id ORDER BY launched_at, launch_id)
