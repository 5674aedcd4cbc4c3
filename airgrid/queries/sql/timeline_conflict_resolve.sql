WITH RECURSIVE spans AS MATERIALIZED (
    SELECT broadcast_id, channel_id, s, e,
           row_number() OVER (PARTITION BY channel_id ORDER BY s, date_inserted DESC, broadcast_id) AS nth
    FROM {timed}
), walk AS (
    SELECT broadcast_id, channel_id, nth, true AS kept, 1::BIGINT AS kept_count, broadcast_id AS holder, e AS free_from
    FROM spans WHERE nth = 1
    UNION ALL
    SELECT a.broadcast_id, a.channel_id, a.nth, s >= free_from, kept_count + (s >= free_from)::INT,
           if(s >= free_from, a.broadcast_id, holder), if(s >= free_from, e, free_from)
    FROM walk w JOIN spans a ON a.channel_id = w.channel_id AND a.nth = w.nth + 1
)
SELECT broadcast_id, channel_id, kept, if(kept, kept_count, NULL) AS position, if(kept, NULL, holder) AS blocked_by
FROM walk
