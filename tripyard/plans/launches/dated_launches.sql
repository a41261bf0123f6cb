SELECT * EXCLUDE (parsed),
       if(strftime(parsed, '%Y-%m-%dT%H:%M:%S.%gZ') = date_utc, parsed, NULL) AS launched_at
FROM (SELECT *, try_strptime(date_utc, '%Y-%m-%dT%H:%M:%S.%gZ') AS parsed FROM launches)
