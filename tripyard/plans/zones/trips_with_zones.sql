SELECT file_month AS partition_date, tpep_pickup_datetime AS pickup_datetime,
       pulocationid AS pickup_zone_id, total_amount, objectid AS zone_objectid, zone, borough
FROM raw_trips LEFT JOIN raw_zones ON pulocationid = locationid
