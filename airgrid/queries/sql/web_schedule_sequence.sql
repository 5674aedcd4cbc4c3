SELECT broadcast_id, 300000 + row_number() OVER (ORDER BY channel_id, s NULLS FIRST, broadcast_id) AS seq,
       channel_id, unix_start_time
FROM {week}
WHERE change_type_ex = 'C' AND channel_id IN {web_channels}
