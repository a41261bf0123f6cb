SELECT unnest(payloads) AS id, launches.id AS launch_id, flight_number FROM launches
