WITH seats AS (
    SELECT id AS launch_id, unnest(crew) AS crew_id, generate_subscripts(crew, 1) AS seat
    FROM launches
), names AS (
    SELECT launch_id, list(name ORDER BY seat) AS crew_names
    FROM seats LEFT JOIN crew ON crew_id = id
    GROUP BY launch_id
)
SELECT launches.id, launches.name, rockets.name AS rocket_name,
       coalesce(payloads, []) AS payload_ids,
       coalesce(crew_names, []) AS crew_names,
       coalesce(list_transform(cores, lambda c: c.core), []) AS core_ids
FROM launches LEFT JOIN rockets ON rocket = rockets.id LEFT JOIN names ON launch_id = launches.id
