WITH counts AS (
    SELECT pulocationid AS zone_id, period, count(*) AS n
    FROM {{trip_facts}}
    WHERE period IS NOT NULL AND pulocationid IS NOT NULL
    GROUP BY ALL
), every_week AS (
    SELECT zone_id, period, coalesce(n, 0) AS num_trips
    FROM (SELECT * FROM (SELECT DISTINCT zone_id FROM counts), {{calendar_weeks}})
    LEFT JOIN counts USING (zone_id, period)
)
SELECT *, num_trips / nullif(lag(num_trips) OVER history, 0) AS growth,
       avg(num_trips) OVER (history ROWS 3 PRECEDING) AS avg_4_weeks,
       (sum(num_trips) OVER history)::BIGINT AS running_trips,
       rank() OVER (PARTITION BY period ORDER BY num_trips DESC) AS week_rank
FROM every_week
WINDOW history AS (PARTITION BY zone_id ORDER BY period)
