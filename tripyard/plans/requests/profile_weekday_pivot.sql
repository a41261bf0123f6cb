SELECT borough, hour_of_day,
       count(*) FILTER (day_of_week = 'Sunday') AS sunday,
       count(*) FILTER (day_of_week = 'Monday') AS monday,
       count(*) FILTER (day_of_week = 'Tuesday') AS tuesday,
       count(*) FILTER (day_of_week = 'Wednesday') AS wednesday,
       count(*) FILTER (day_of_week = 'Thursday') AS thursday,
       count(*) FILTER (day_of_week = 'Friday') AS friday,
       count(*) FILTER (day_of_week = 'Saturday') AS saturday
FROM {{borough_trips}}
WHERE pickup >= '2023-01-01' AND pickup < '2023-04-01'
GROUP BY ALL
