SELECT filename, mtime, split_part(name, '.', 1) AS output_name, hour_of_day, day_of_week_num,
       day_of_week, count(*) AS num_trips
FROM {{checked_requests}} JOIN {{borough_trips}} USING (borough)
WHERE reason IS NULL AND pickup >= start_date AND pickup < end_date
GROUP BY ALL
