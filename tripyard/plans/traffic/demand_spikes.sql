WITH hours AS (
    SELECT pulocationid AS zone_id, date_trunc('hour', pickup) AS hour_start, count(*) AS num_trips
    FROM {{trip_facts}}
    WHERE period IS NOT NULL AND pulocationid IS NOT NULL
    GROUP BY ALL
)
SELECT zone_id, hour_start, num_trips, elsewhere / 11 AS usual_trips
FROM (SELECT *, sum(num_trips) OVER (PARTITION BY zone_id, dayofweek(hour_start), hour(hour_start))
                - num_trips AS elsewhere
      FROM hours)
WHERE num_trips >= 10 AND 11 * num_trips > 3 * elsewhere
