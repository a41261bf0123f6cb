WITH periods AS (
    SELECT 'week' AS grain, period::DATE AS period_start, period::DATE + 7 AS period_end
    FROM {{calendar_weeks}}
    UNION ALL
    SELECT 'month', make_date(2023, n, 1), make_date(2023, n + 1, 1) FROM range(1, 4) months(n)
)
SELECT grain, period_start, period_end, zone_id, count(tpep_pickup_datetime) AS num_trips,
       count(DISTINCT tpep_pickup_datetime::DATE) AS days_with_trips
FROM (SELECT * FROM periods, {{zone_boroughs}})
LEFT JOIN raw_trips ON pulocationid = zone_id
      AND tpep_pickup_datetime >= period_start AND tpep_pickup_datetime < period_end
GROUP BY ALL
