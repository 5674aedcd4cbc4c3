-- Airings that have a file_key, as streaming events.
SELECT file_key, broadcast_id, deleted, s + shift AS unix_start_time, e + shift AS unix_end_time,
       coalesce({text:title_en}, {text:title_vi}) AS title_en,
       coalesce({text:a.title_vi}, {text:a.title_en}) AS title_vi,
       coalesce({text:subtitle_en}, {text:subtitle_vi}) AS subtitle_en,
       coalesce({text:a.subtitle_vi}, {text:a.subtitle_en}) AS subtitle_vi,
       coalesce({text:short_summary_en}, {text:short_summary_vi}) AS short_summary_en,
       coalesce({text:a.short_summary_vi}, {text:a.short_summary_en}) AS short_summary_vi,
       label_en AS genre_en, label_vi AS genre_vi,
       CASE WHEN home_made IS DISTINCT FROM 'Y' AND list_contains(ott_denied_genres, a.genre_id) THEN 'N'
            ELSE ott_enabled END AS ott_enabled,
       {image:image_url} AS image_url
FROM (
    SELECT *, coalesce(change_type_ex = 'D', false) AS deleted,
           CASE WHEN deleted AND s IS NOT NULL THEN 86400 * ({today} - 2 - {local:s}::DATE) ELSE 0 END AS shift
    FROM @) a
LEFT JOIN genres USING (genre_id)
LEFT JOIN channels USING (channel_id)
