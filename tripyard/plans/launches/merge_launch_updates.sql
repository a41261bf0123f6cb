SELECT id, flight_number, name, date_utc, upcoming, success, len(payloads)::INTEGER AS num_payloads,
       load_id
FROM {{launch_records}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY load_id DESC, response_id DESC, record_index DESC) = 1
UNION ALL
SELECT id, flight_number, name, date_utc, upcoming, success, len(payloads)::INTEGER, NULL
FROM launches ANTI JOIN {{launch_records}} USING (id)
