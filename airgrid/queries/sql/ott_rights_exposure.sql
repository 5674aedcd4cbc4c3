SELECT channel_id, genre_id, count(*) AS airing_count, sum(e - s)::BIGINT AS air_seconds,
       count(*) FILTER (ott_enabled = 'Y') AS offered_count, air_seconds / any_value(whole) AS share
FROM (SELECT *, sum(e - s) OVER (PARTITION BY channel_id) AS whole FROM {upcoming} WHERE {is_timed})
JOIN channels USING (channel_id)
WHERE home_made IS DISTINCT FROM 'Y' AND list_contains(ott_denied_genres, genre_id)
  AND channel_id IN (SELECT channel_id FROM channel_service WHERE ott_enabled = 'Y')
GROUP BY channel_id, genre_id
