SELECT file_id, sum(copies)::BIGINT AS row_count, count(*) AS version_count,
       count(*) FILTER (NOT is_valid) AS invalid_count,
       count(*) FILTER (NOT is_current) AS superseded_count,
       count(*) FILTER (g.genre_id IS NULL) AS unknown_genre_count,
       count(*) FILTER (lacks_channel AND named_channel IS NULL) AS unresolved_count,
       count(*) FILTER (stamp > starts) AS late_count,
       min(start_day) AS first_day, max(start_day) AS last_day
FROM {repaired:{versions}} v LEFT JOIN genres g ON g.genre_id = v.genre_id
GROUP BY file_id
