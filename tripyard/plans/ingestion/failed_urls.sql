SELECT DISTINCT load_id, resource, url
FROM api_responses ANTI JOIN {{accepted_pages}} USING (load_id, url)
