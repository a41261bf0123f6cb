WITH entries AS (SELECT * FROM {{request_entries}}),
polls AS (
    SELECT poll_id, lag(poll_id) OVER (ORDER BY poll_id) AS previous_poll
    FROM (SELECT DISTINCT poll_id FROM request_polls)
)
SELECT entry.poll_id, entry.filename, entry.mtime,
       if(prior.mtime IS NULL, 'new', 'modified') AS change,
       prior.mtime AS previous_mtime,
       EXISTS (SELECT 1 FROM entries earlier
               WHERE earlier.filename = entry.filename AND earlier.mtime = entry.mtime
                 AND earlier.poll_id < entry.poll_id) AS seen_before
FROM entries entry
JOIN polls USING (poll_id)
LEFT JOIN entries prior ON prior.poll_id = previous_poll AND prior.filename = entry.filename
WHERE prior.mtime IS DISTINCT FROM entry.mtime
