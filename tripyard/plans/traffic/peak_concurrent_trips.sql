WITH events AS (
    SELECT unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment,
           unnest([1, -1]) AS change
    FROM raw_trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime
    UNION ALL
    SELECT unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2023-04-01', INTERVAL 1 DAY)), 0
), levels AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment) AS running FROM events GROUP BY moment
)
SELECT moment::DATE AS day, running::BIGINT AS peak_trips, moment AS peak_at
FROM levels
WHERE moment >= '2023-01-01' AND moment < '2023-04-01'
QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY running DESC, moment) = 1
