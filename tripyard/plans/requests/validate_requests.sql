SELECT filename, mtime, reason, if(reason IS NULL, name, NULL) AS request_filename,
       if(reason IS NULL, borough, NULL) AS borough,
       if(reason IS NULL, start_date, NULL) AS start_date,
       if(reason IS NULL, end_date, NULL) AS end_date
FROM {{checked_requests}}
