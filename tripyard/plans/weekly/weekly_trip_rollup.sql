SELECT period, count(vendorid) AS num_trips,
       round_even(coalesce(sum(amount), 0), 2)::DOUBLE AS total_amount,
       round_even(coalesce(sum(distance), 0), 2)::DOUBLE AS trip_distance,
       trunc(coalesce(sum(passengers), 0))::BIGINT AS passenger_count
FROM {{calendar_weeks}} LEFT JOIN {{trip_facts}} USING (period)
GROUP BY period
