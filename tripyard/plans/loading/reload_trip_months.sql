SELECT * EXCLUDE (is_reissued)
FROM {{loadable_trips}}
WHERE is_reissued OR partition_date NOT IN (SELECT file_month FROM reissued_trips)
