-- A row for each borough that lists a trip's zone id and each zone row with that id.
SELECT listed.borough, tpep_pickup_datetime AS pickup, hour(pickup) AS hour_of_day,
       dayofweek(pickup) AS day_of_week_num, dayname(pickup) AS day_of_week
FROM raw_trips
JOIN (SELECT DISTINCT locationid, borough FROM raw_zones) listed ON pulocationid = listed.locationid
JOIN raw_zones ON pulocationid = raw_zones.locationid
WHERE listed.borough IN ('Manhattan', 'Brooklyn', 'Queens', 'Bronx', 'Staten Island')
