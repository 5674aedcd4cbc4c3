WITH present AS (
    SELECT DISTINCT ON (channel_id) * FROM {timed} WHERE {local:s} <= {now} AND {now} < {local:e}
    ORDER BY s DESC, date_inserted DESC, broadcast_id
), coming AS (
    SELECT DISTINCT ON (channel_id) * FROM {timed} WHERE {local:s} > {now} ORDER BY s, date_inserted DESC, broadcast_id
)
SELECT channel_id, p.broadcast_id AS now_id, p.title_vi AS now_title, p.e AS now_end,
       ({epoch:{now}} - p.s) / (p.e - p.s) AS progress,
       c.broadcast_id AS next_id, c.title_vi AS next_title, c.s AS next_start
FROM (SELECT DISTINCT channel_id FROM channel_service)
LEFT JOIN present p USING (channel_id)
LEFT JOIN coming c USING (channel_id)
