WITH taken AS {batch:{ready}}
SELECT broadcast_id, 'kept' AS outcome, * EXCLUDE (broadcast_id) FROM broadcasts ANTI JOIN taken USING (broadcast_id)
UNION ALL
SELECT t.broadcast_id, if(b.broadcast_id IS NULL, 'inserted', 'updated'), t.is_rebroadcast, new_channel,
       t.broadcast_date, t.start_date, t.start_time, t.end_date, t.end_time, new_program, t.image_url,
       t.date_created, t.date_updated, if(b.broadcast_id IS NULL, from_source, b.user_created), new_change
FROM taken t LEFT JOIN broadcasts b ON b.broadcast_id = t.broadcast_id
