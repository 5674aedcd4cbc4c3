WITH chosen AS (SELECT service_id AS file_key, w.* FROM {ott_services} JOIN {week} w USING (channel_id))
SELECT file_key AS service_id, position, broadcast_id, is_filler, deleted, unix_start_time, unix_end_time,
       title_en, title_vi, short_summary_vi, genre_vi, ott_enabled, image_url
FROM {json_events:chosen}
WHERE NOT withheld
