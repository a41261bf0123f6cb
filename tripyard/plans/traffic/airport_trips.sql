SELECT airport_zone_id, direction, pickup::DATE AS pickup_date, count(*) AS num_trips,
       round_even(sum(amount), 2)::DOUBLE AS total_amount,
       count(*) FILTER (payment_type = 1) / count(*) AS card_share
FROM (SELECT *, unnest([pulocationid, dolocationid]) AS airport_zone_id,
             unnest(['from', 'to']) AS direction
      FROM {{trip_facts}})
WHERE in_calendar
  AND airport_zone_id IN (SELECT locationid FROM raw_zones WHERE contains(zone, 'Airport'))
GROUP BY ALL
