WITH shown AS (
    SELECT *, min(starts) OVER (PARTITION BY program_id) AS premiere_start,
           date_diff('second', lag(starts) OVER (PARTITION BY program_id, channel_id ORDER BY starts), starts) AS pause
    FROM (SELECT *, {moment:start} AS starts FROM broadcasts)
    WHERE change_type = 'C' AND starts IS NOT NULL AND channel_id <> 0
)
SELECT program_id, title_en, count(*) AS airing_count, count(DISTINCT channel_id) AS channel_count,
       min(broadcast_id) FILTER (starts = premiere_start) AS premiere_id, premiere_start, min(pause) AS shortest_repeat,
       count(*) FILTER (starts > premiere_start AND is_rebroadcast IS DISTINCT FROM 'Y') AS unflagged_count
FROM shown JOIN programs USING (program_id)
GROUP BY program_id, title_en, premiere_start
