WITH chosen AS (SELECT service_id AS file_key, w.* FROM {ott_services} JOIN {week} w USING (channel_id))
SELECT file_key AS service_id, * EXCLUDE (file_key) FROM {ott_events:chosen}
