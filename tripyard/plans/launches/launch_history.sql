WITH sightings AS (
    SELECT id, name, date_utc, upcoming, load_id
    FROM {{launch_records}}
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, load_id
        ORDER BY response_id DESC, record_index DESC) = 1
), starts AS (
    SELECT * FROM sightings
    QUALIFY lag([name, date_utc, upcoming::VARCHAR]) OVER (PARTITION BY id ORDER BY load_id)
            IS DISTINCT FROM [name, date_utc, upcoming::VARCHAR]
)
SELECT id, (row_number() OVER history)::INTEGER AS version, name, date_utc, upcoming,
       load_id AS valid_from_load, lead(load_id) OVER history AS valid_to_load
FROM starts
WINDOW history AS (PARTITION BY id ORDER BY load_id)
