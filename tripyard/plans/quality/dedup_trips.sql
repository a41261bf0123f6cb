SELECT * EXCLUDE (file_month), min(file_month) AS first_file_month, count(*) AS num_copies,
       count(DISTINCT file_month) AS num_files
FROM raw_trips
GROUP BY ALL
