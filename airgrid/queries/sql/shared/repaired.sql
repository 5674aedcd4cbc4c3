-- Feed rows with their repaired values.
SELECT r.*, coalesce(r.channel_id, 0) = 0 AS lacks_channel, named.channel_id AS named_channel,
       CASE WHEN lacks_channel AND named_channel IS NOT NULL THEN named_channel ELSE r.channel_id END AS new_channel,
       CASE WHEN r.genre_id IN (SELECT genre_id FROM genres) THEN r.genre_id ELSE '0x0_0x0_0' END AS new_genre
FROM (@) r
LEFT JOIN (SELECT {key:service_name} AS name_key, min(channel_id) AS channel_id FROM channel_service GROUP BY 1) named
    ON named.name_key = {key:r.channel_name}
