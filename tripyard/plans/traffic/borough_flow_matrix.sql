SELECT strftime(pickup, '%Y-%m') AS pickup_month, origin.borough AS pickup_borough,
       destination.borough AS dropoff_borough, count(*) AS num_trips,
       round_even(sum(amount), 2)::DOUBLE AS total_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month, pickup_borough) AS share_of_origin
FROM {{trip_facts}}
LEFT JOIN {{zone_boroughs}} origin ON pulocationid = origin.zone_id
LEFT JOIN {{zone_boroughs}} destination ON dolocationid = destination.zone_id
WHERE in_calendar
GROUP BY 1, 2, 3
