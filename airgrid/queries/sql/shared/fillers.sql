-- The holes of in-house channels among airings that have a file_key: from each uncovered end to the next start.
WITH spans AS (
    SELECT DISTINCT file_key, s, e FROM @
    WHERE {is_timed} AND channel_id IN (SELECT channel_id FROM channels WHERE home_made = 'Y')
), open_ends AS (
    SELECT DISTINCT a.file_key, a.e FROM spans a
    ANTI JOIN spans b ON a.file_key = b.file_key AND b.s <= a.e AND a.e < b.e
)
SELECT o.file_key, o.e AS unix_start_time, min(b.s) AS unix_end_time
FROM open_ends o JOIN spans b ON o.file_key = b.file_key AND b.s > o.e
GROUP BY ALL
