SELECT filename, mtime, hour_of_day, day_of_week_num, count(*) AS num_trips
FROM (SELECT * FROM {{checked_requests}} WHERE reason IS NULL
      QUALIFY row_number() OVER (PARTITION BY filename ORDER BY poll_id DESC) = 1)
JOIN {{borough_trips}} USING (borough)
WHERE pickup >= start_date AND pickup < end_date
GROUP BY ALL
