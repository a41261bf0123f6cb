SELECT pickup_zone_id, dropoff_zone_id, len(sorted) AS num_trips,
       sorted[(50 * len(sorted) + 99) // 100] AS p50_seconds,
       sorted[(90 * len(sorted) + 99) // 100] AS p90_seconds,
       sorted[(99 * len(sorted) + 99) // 100] AS p99_seconds
FROM (SELECT pulocationid AS pickup_zone_id, dolocationid AS dropoff_zone_id,
             list_sort(list(seconds)) AS sorted
      FROM {{trip_facts}}
      WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL AND seconds > 0
      GROUP BY ALL)
