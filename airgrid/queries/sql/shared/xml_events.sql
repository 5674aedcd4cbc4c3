-- Every channel's events and fillers for set-top boxes.
WITH shown AS (SELECT channel_id AS file_key, * FROM {week} WHERE change_type_ex = 'C')
SELECT channel_id, broadcast_id, false AS is_filler, {utc:s} AS start_utc, {utc:e} AS end_utc,
       coalesce({xml_text:a.title_en}, {xml_text:a.title_vi}) AS title_en,
       coalesce({xml_text:a.title_vi}, {xml_text:a.title_en}) AS title_vi,
       coalesce({xml_text:a.short_summary_vi}, {xml_text:a.short_summary_en}) AS short_summary_vi,
       label_vi AS genre_vi
FROM shown a LEFT JOIN genres USING (genre_id)
UNION ALL BY NAME
SELECT file_key AS channel_id, true AS is_filler, {utc:unix_start_time} AS start_utc, {utc:unix_end_time} AS end_utc
FROM {fillers:shown}
