-- The export table after importing a batch.
SELECT * FROM epg_export ANTI JOIN @ USING (broadcast_id)
UNION ALL
SELECT broadcast_id, broadcast_date, new_channel, start_date, start_time, end_date, end_time,
       starts - INTERVAL 7 HOUR, ends - INTERVAL 7 HOUR, {epoch:starts}, {epoch:ends}, duration, new_program,
       title_en, title_vi, subtitle_en, subtitle_vi, short_summary_en, short_summary_vi, summary_en, summary_vi,
       director, cast_list, ott_enabled, image_url, is_rebroadcast, new_genre, parental_rating, from_source,
       new_change, '0', NULL, change_type_ex, '0', {now}
FROM @
