SELECT feed, count(broadcast_id) AS row_count,
       count(*) FILTER (lacks_channel AND named_channel IS NOT NULL) AS resolved_count,
       count(*) FILTER (lacks_channel AND named_channel IS NULL) AS unresolved_count,
       count(broadcast_id) FILTER (g.genre_id IS NULL) AS default_genre_count,
       count(broadcast_id) FILTER (coalesce(program_id, '0') = '0') AS derived_code_count,
       count(*) FILTER (spills) AS spillover_count,
       count(*) FILTER (is_short) AS short_count
FROM (VALUES ('inhouse'), ('national'), ('third_party')) feeds(feed)
LEFT JOIN {batch:{ready}} t USING (feed)
LEFT JOIN genres g ON g.genre_id = t.genre_id
GROUP BY feed
