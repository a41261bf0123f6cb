SELECT file_month, pickup_month,
       CASE WHEN pickup_month IS NULL THEN 'unknown' WHEN pickup_month = file_month THEN 'on_time'
            WHEN pickup_month < file_month THEN 'late' ELSE 'early' END AS timing,
       count(*) AS num_trips,
       count(*) / sum(count(*)) OVER (PARTITION BY file_month) AS share_of_file,
       round_even(sum(amount), 2)::DOUBLE AS total_amount,
       min(pickup) AS first_pickup, max(pickup) AS last_pickup
FROM (SELECT *, strftime(pickup, '%Y-%m') AS pickup_month FROM {{trip_facts}})
GROUP BY file_month, pickup_month
