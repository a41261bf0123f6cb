SELECT zone_id, date_trunc('hour', moment) AS hour_start,
       count(*) FILTER (change < 0) AS departures,
       count(*) FILTER (change > 0) AS arrivals, sum(change)::BIGINT AS net_flow,
       (sum(sum(change)) OVER (PARTITION BY zone_id, hour_start::DATE
                               ORDER BY hour_start))::BIGINT AS day_balance
FROM (SELECT pulocationid AS zone_id, tpep_pickup_datetime AS moment, -1 AS change FROM raw_trips
      UNION ALL SELECT dolocationid, tpep_dropoff_datetime, 1 FROM raw_trips)
WHERE zone_id IS NOT NULL AND moment >= '2023-01-01' AND moment < '2023-04-01'
GROUP BY 1, 2
