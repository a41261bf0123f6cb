SELECT split_part(name, '.', 1) AS output_name, count(*) AS num_requests,
       count(DISTINCT filename) AS num_files,
       last(filename ORDER BY poll_id, filename) AS last_filename,
       last(format('Number of trips by hour of day in {}, from {} to {}', borough, start_text,
           end_text)
            ORDER BY poll_id, filename) AS title
FROM {{checked_requests}}
WHERE reason IS NULL
GROUP BY ALL
