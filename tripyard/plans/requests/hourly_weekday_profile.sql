SELECT hour_of_day, day_of_week_num, day_of_week, count(*) AS num_trips
FROM {{borough_trips}}
WHERE borough = 'Staten Island' AND pickup >= '2023-01-10' AND pickup < '2023-01-25'
GROUP BY ALL
