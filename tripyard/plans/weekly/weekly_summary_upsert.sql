SELECT * FROM prior_weeks ANTI JOIN {{calendar_weeks}} USING (period)
UNION ALL
SELECT * FROM {{weekly_trip_rollup}}
