SELECT p.broadcast_id,
       CASE WHEN b.broadcast_id IS NULL THEN 'new'
            WHEN p.change_type = 'D' AND b.change_type IS DISTINCT FROM 'D' THEN 'withdrawn'
            WHEN guide_day IS DISTINCT FROM {date:b.broadcast_date}
              OR (p.channel_id <> 0 AND p.channel_id IS DISTINCT FROM b.channel_id) THEN 'moved'
            WHEN starts IS DISTINCT FROM {moment:b.start} OR ends IS DISTINCT FROM {moment:b.end} THEN 'retimed'
            ELSE 'same_slot' END AS change_kind,
       date_diff('second', {moment:b.start}, starts) AS start_shift
FROM {pending} p LEFT JOIN broadcasts b ON b.broadcast_id = p.broadcast_id
WHERE is_valid
