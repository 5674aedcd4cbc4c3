SELECT r.broadcast_id, r.file_id,
       if(t.broadcast_id IS NULL, r.status, '1') AS status,
       if(t.broadcast_id IS NULL, r.channel_id, new_channel) AS channel_id,
       if(t.broadcast_id IS NULL, r.genre_id, new_genre) AS genre_id,
       r.program_id, r.change_type
FROM epg_record r LEFT JOIN {repaired:{ready}} t ON t.broadcast_id = r.broadcast_id
