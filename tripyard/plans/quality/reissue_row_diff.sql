SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old_copies,
       count(*) FILTER (is_new) AS new_copies
FROM (SELECT *, false AS is_new FROM raw_trips
      WHERE file_month IN (SELECT file_month FROM reissued_trips)
      UNION ALL SELECT *, true FROM reissued_trips)
GROUP BY ALL
HAVING old_copies <> new_copies
