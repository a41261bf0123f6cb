WITH by_launch AS (SELECT DISTINCT id AS launch_id, unnest(crew) AS other_id FROM launches),
by_crew AS (SELECT DISTINCT unnest(launches) AS launch_id, id AS other_id FROM crew),
carried AS (SELECT DISTINCT id AS launch_id, unnest(payloads) AS other_id FROM launches)
SELECT * FROM (
    SELECT 'unknown_rocket' AS problem, id AS launch_id, rocket AS other_id
    FROM launches WHERE rocket NOT IN (SELECT id FROM rockets)
    UNION ALL
    SELECT if(other_id IN (SELECT id FROM crew), 'missing_in_crew', 'unknown_crew'), *
    FROM (FROM by_launch EXCEPT FROM by_crew)
    UNION ALL
    SELECT if(launch_id IN (SELECT id FROM launches), 'missing_in_launch', 'unknown_launch'), *
    FROM (FROM by_crew EXCEPT FROM by_launch)
    UNION ALL
    SELECT 'shared_payload', * FROM carried QUALIFY count(*) OVER (PARTITION BY other_id) > 1
)
WHERE launch_id IS NOT NULL AND other_id IS NOT NULL
