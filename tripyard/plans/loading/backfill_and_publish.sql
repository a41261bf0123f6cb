WITH stored AS (
    SELECT *
    FROM (SELECT 1 AS run_no, * FROM {{load_monthly_trips}}
          UNION ALL SELECT 2, * FROM {{reload_trip_months}})
    WHERE partition_date IN ('2023-01', '2023-02', '2023-03')
), weeks AS (
    SELECT unnest([1, 2]) AS run_no, period, period::DATE AS sunday FROM {{calendar_weeks}}
)
SELECT weeks.run_no, 'trips_by_week.csv' AS file_name, period AS label,
       count(vendor_id) AS num_trips,
       round(coalesce(fsum(total_amount) FILTER (isfinite(total_amount)), 0), 2) AS total_amount
FROM weeks LEFT JOIN stored
  ON stored.run_no = weeks.run_no AND pickup_datetime >= sunday AND pickup_datetime < sunday + 7
GROUP BY ALL
UNION ALL
SELECT run_no, 'manhattan_stats.geojson', zone, count(*), NULL
FROM stored JOIN {{zone_shapes}} ON pickup_zone_id = locationid
WHERE borough = 'Manhattan'
GROUP BY run_no, zone, the_geom
