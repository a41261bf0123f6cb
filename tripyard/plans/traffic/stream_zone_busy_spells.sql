WITH gaps AS (
    SELECT pulocationid AS zone_id, pickup,
           pickup > lag(pickup) OVER (PARTITION BY pulocationid ORDER BY pickup)
                    + INTERVAL 30 MINUTE AS after_gap
    FROM {{trip_facts}}
    WHERE in_calendar AND pulocationid IS NOT NULL
)
SELECT zone_id, min(pickup) AS first_pickup, max(pickup) AS last_pickup, count(*) AS num_trips
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY zone_id ORDER BY pickup) AS spell
      FROM gaps)
GROUP BY zone_id, spell
