SELECT 'launch_data_' || load_id AS dataset, load_id, resource, id AS record_id, name
FROM {{page_records}} ANTI JOIN {{failed_urls}} USING (load_id)
