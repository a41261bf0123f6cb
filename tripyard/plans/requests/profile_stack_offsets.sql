SELECT borough, hour_of_day, day_of_week_num, count(*) AS num_trips,
       (sum(count(*)) OVER bar - count(*))::BIGINT AS stack_start,
       (sum(count(*)) OVER bar)::BIGINT AS stack_end
FROM {{borough_trips}}
WHERE pickup >= '2023-01-01' AND pickup < '2023-04-01'
GROUP BY 1, 2, 3
WINDOW bar AS (PARTITION BY borough, hour_of_day ORDER BY day_of_week_num)
