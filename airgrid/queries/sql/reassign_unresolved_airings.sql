WITH flagged AS MATERIALIZED (
    SELECT v.*, if(coalesce(v.channel_id, 0) = 0, accepted.channel_id, NULL) AS assigned
    FROM {versions} v LEFT JOIN {suggestions} accepted ON accepted.name_key = {key:v.channel_name}
), named AS (
    SELECT broadcast_id, sum(copies)::BIGINT AS staging_rows FROM flagged WHERE assigned IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT broadcast_id, assigned, if(NOT inhouse AND start_day <> guide_day, 'D', change_type) AS new_change,
           if(if(inhouse, duration < 180, duration <= 60), 'D', new_change) AS new_change_ex
    FROM (SELECT *, assigned IN (SELECT channel_id FROM channels WHERE home_made = 'Y') AS inhouse
          FROM {originals:flagged} WHERE assigned IS NOT NULL)
), judged AS (
    SELECT broadcast_id, staging_rows, assigned, new_change, new_change_ex, b, x,
           assigned IS NOT NULL AND b.broadcast_id IS NOT NULL AND coalesce(b.channel_id, 0) = 0 AS stored_moves,
           assigned IS NOT NULL AND x.broadcast_id IS NOT NULL AND coalesce(x.channel_id, 0) = 0 AS export_moves
    FROM named LEFT JOIN moves USING (broadcast_id)
    LEFT JOIN broadcasts b USING (broadcast_id) LEFT JOIN epg_export x USING (broadcast_id)
)
SELECT broadcast_id, staging_rows, stored_moves OR export_moves AS moved,
       if(stored_moves, assigned, b.channel_id) AS channel_id,
       if(stored_moves, new_change, b.change_type) AS change_type,
       if(export_moves, assigned, x.channel_id) AS export_channel_id,
       if(export_moves, new_change_ex, x.change_type_ex) AS change_type_ex,
       if(export_moves, {now}, x.date_inserted) AS date_inserted
FROM judged
