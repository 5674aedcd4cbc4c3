-- The events of the files that the main partner is due.
WITH chosen AS (
    SELECT service_id AS file_key, w.* FROM {decisions} JOIN {week} w USING (channel_id)
    WHERE send AND guide_day < {today} + day_count
)
FROM {json_events:chosen}
