SELECT * EXCLUDE (is_reissued)
FROM {{loadable_trips}}
WHERE NOT is_reissued AND partition_date IN ('2023-01', '2023-02', '2023-03')
