SELECT borough, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS num_trips,
       round_even(sum(amount), 2)::DOUBLE AS total_amount
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, pickup)
                - to_minutes(unnest([0, 15, 30, 45])) AS window_start
      FROM {{trip_facts}} WHERE in_calendar)
JOIN {{zone_boroughs}} ON pulocationid = zone_id
WHERE borough IS NOT NULL
GROUP BY ALL
