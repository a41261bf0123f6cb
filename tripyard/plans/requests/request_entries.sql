SELECT poll_id, filename, mtime, body FROM request_polls
WHERE is_file AND ends_with(filename, '.json')
