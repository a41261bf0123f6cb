SELECT rocket AS rocket_id, year(launched_at)::INTEGER AS launch_year, rockets.name AS rocket_name,
       count(*) AS num_launches, avg(success::INTEGER) AS success_rate,
       len(list_distinct(flatten(list(coalesce(payloads, []))))) AS num_payloads,
       coalesce(sum(len(list_filter(cores, lambda c: c.landing_success))), 0)::BIGINT
           AS num_landings
FROM {{dated_launches}} LEFT JOIN rockets ON rocket = rockets.id
WHERE upcoming IS NOT TRUE
GROUP BY 1, 2, 3
