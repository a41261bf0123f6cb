WITH once AS (
    WITH raw_trips AS (SELECT DISTINCT * REPLACE ('' AS file_month) FROM raw_trips)
    SELECT period, count(*) AS trips, sum(amount) AS net, sum(greatest(amount, 0)) AS charged
    FROM {{trip_facts}}
    GROUP BY period
), delivered AS (
    SELECT period, count(*) AS trips, sum(amount) AS reported FROM {{trip_facts}} GROUP BY period
)
SELECT period, delivered.trips - once.trips AS num_repeats,
       round_even(reported, 2)::DOUBLE AS reported_amount,
       round_even(reported - net, 2)::DOUBLE AS repeated_amount,
       round_even(charged, 2)::DOUBLE AS charged_amount,
       round_even(charged - net, 2)::DOUBLE AS refunded_amount,
       round_even(net, 2)::DOUBLE AS net_amount
FROM once JOIN delivered USING (period)
