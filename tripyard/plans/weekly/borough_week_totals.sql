SELECT ['week_borough', 'week', 'borough', 'all'][grouping(period, borough) + 1] AS level,
       period, borough, count(vendorid) AS num_trips,
       round_even(sum(amount), 2)::DOUBLE AS total_amount,
       round_even(sum(distance), 2)::DOUBLE AS trip_distance
FROM {{trip_facts}} LEFT JOIN {{zone_boroughs}} ON pulocationid = zone_id
WHERE period IS NOT NULL
GROUP BY CUBE (period, borough)
HAVING count(*) > 0
