WITH spans AS (SELECT broadcast_id, channel_id, s, e FROM {timed})
SELECT a.broadcast_id, a.channel_id, count(*) AS on_air_count,
       first(b.broadcast_id ORDER BY b.e DESC, b.s, b.broadcast_id) AS other_id,
       least(max(b.e), a.e) - a.s AS overlap_seconds, a.e <= max(b.e) AS nested
FROM spans a JOIN spans b ON a.channel_id = b.channel_id AND b.s <= a.s AND b.e > a.s
WHERE b.s < a.s OR b.broadcast_id < a.broadcast_id
GROUP BY a.broadcast_id, a.channel_id, a.s, a.e
