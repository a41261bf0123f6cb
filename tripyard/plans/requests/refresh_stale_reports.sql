WITH versions AS (
    SELECT *, true AS is_old, file_month NOT IN (SELECT file_month FROM reissued_trips) AS is_new
    FROM raw_trips
    UNION ALL SELECT *, false, true FROM reissued_trips
), counted AS (
    SELECT listed.borough, tpep_pickup_datetime AS pickup, is_old, is_new
    FROM versions
    JOIN (SELECT DISTINCT locationid, borough FROM raw_zones) listed
      ON pulocationid = listed.locationid
    JOIN raw_zones ON pulocationid = raw_zones.locationid
)
SELECT filename, mtime, hour(pickup) AS hour_of_day, dayofweek(pickup) AS day_of_week_num,
       count(*) FILTER (is_old) AS old_trips, count(*) FILTER (is_new) AS new_trips
FROM {{checked_requests}} JOIN counted USING (borough)
WHERE reason IS NULL AND pickup >= start_date AND pickup < end_date
GROUP BY ALL
HAVING old_trips <> new_trips
