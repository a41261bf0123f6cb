WITH new_trips AS (
    SELECT * FROM reissued_trips
    UNION ALL
    SELECT * FROM raw_trips WHERE file_month NOT IN (SELECT file_month FROM reissued_trips)
), differing AS (
    (SELECT * FROM new_trips EXCEPT ALL SELECT * FROM raw_trips)
    UNION ALL
    (SELECT * FROM raw_trips EXCEPT ALL SELECT * FROM new_trips)
)
SELECT *, EXISTS (SELECT 1 FROM differing WHERE tpep_pickup_datetime >= period::DATE
                                            AND tpep_pickup_datetime < period::DATE + 7)
                                                AS recomputed
FROM (WITH raw_trips AS (SELECT * FROM new_trips) SELECT * FROM {{weekly_trip_rollup}})
