SELECT * FROM {{weekly_trip_rollup}}
