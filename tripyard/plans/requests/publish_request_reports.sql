WITH winners AS (
    SELECT *, split_part(name, '.', 1) || '.json' AS report_file
    FROM {{checked_requests}}
    WHERE reason IS NULL AND strlen(report_file) <= 255
      AND NOT contains(report_file, '/') AND NOT contains(report_file, chr(0))
    QUALIFY row_number() OVER (PARTITION BY report_file ORDER BY poll_id DESC, filename DESC) = 1
)
SELECT report_file, filename, mtime, count(pickup) AS num_trips
FROM winners LEFT JOIN {{borough_trips}} trips
  ON trips.borough = winners.borough AND pickup >= start_date AND pickup < end_date
GROUP BY ALL
