WITH usable AS (
    SELECT pulocationid, dolocationid,
           if(isfinite(trip_distance) AND trip_distance > 0, trip_distance, NULL) AS miles,
           if(isfinite(total_amount) AND total_amount > 0, total_amount, NULL) AS paid,
           if(isfinite(passenger_count) AND passenger_count > 0, passenger_count, NULL) AS riders
    FROM raw_trips
), medians AS (
    SELECT grouping(pulocationid, dolocationid) AS level, pulocationid AS origin,
           dolocationid AS destination, quantile_disc(miles, 0.5) AS miles,
           quantile_disc(paid, 0.5) AS paid, quantile_disc(riders, 0.5) AS riders
    FROM usable
    GROUP BY ROLLUP (pulocationid, dolocationid)
), options AS (
    SELECT raw_trips.*, ['reported', 'route', 'zone', 'all'] AS sources,
           [if(isfinite(trip_distance), trip_distance, NULL), r.miles, z.miles, a.miles] AS d,
           [if(isfinite(total_amount), total_amount, NULL), r.paid, z.paid, a.paid] AS m,
           [if(isfinite(passenger_count), passenger_count, NULL), r.riders, z.riders, a.riders] AS p
    FROM raw_trips
    LEFT JOIN medians r ON r.level = 0 AND r.origin = pulocationid AND r.destination = dolocationid
    LEFT JOIN medians z ON z.level = 1 AND z.origin = pulocationid
    LEFT JOIN medians a ON a.level = 3
)
SELECT * EXCLUDE (sources, d, m, p) REPLACE (list_any_value(d) AS trip_distance,
           list_any_value(p) AS passenger_count, list_any_value(m) AS total_amount),
       if(list_count(d) = 0, 'none', sources[list_position(d, list_any_value(d))])
           AS distance_source,
       if(list_count(m) = 0, 'none', sources[list_position(m, list_any_value(m))]) AS amount_source,
       if(list_count(p) = 0, 'none', sources[list_position(p, list_any_value(p))])
           AS passenger_source
FROM options
