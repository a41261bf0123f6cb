WITH checked AS (
    SELECT *, coalesce(status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'ARRAY', false)
               AS is_good
    FROM api_responses
), placed AS (
    SELECT *, response_id = min(response_id) OVER same_url AS is_first,
           bool_or(is_good) OVER same_url AS ever_good
    FROM checked
    WINDOW same_url AS (PARTITION BY load_id, resource, url)
)
SELECT load_id, resource, count(*) AS num_attempts,
       count(*) FILTER (status IS NULL) AS num_timeouts,
       count(*) FILTER (status <> 200) AS num_http_errors,
       count(*) FILTER (status = 200 AND NOT is_good) AS num_malformed,
       count(DISTINCT url) AS num_urls,
       count(*) FILTER (is_first AND ever_good AND NOT is_good) AS num_recovered_urls,
       count(*) FILTER (is_first AND NOT ever_good) AS num_lost_urls
FROM placed
GROUP BY ALL
