-- Each airing and way in which the imported tables disagree about it.
WITH links AS (
    SELECT broadcast_id, program_id, channel_id FROM broadcasts
    UNION
    SELECT broadcast_id, program_id, channel_id FROM epg_export
)
SELECT broadcast_id, 'not_in_broadcasts' AS problem
FROM (SELECT broadcast_id FROM epg_export UNION SELECT broadcast_id FROM {versions} WHERE is_current AND status = '1')
ANTI JOIN broadcasts USING (broadcast_id)
UNION
SELECT broadcast_id, 'not_in_export' FROM broadcasts b ANTI JOIN epg_export USING (broadcast_id)
WHERE {date:b.broadcast_date} >= {today} - 3
UNION
SELECT broadcast_id, 'times_differ' FROM broadcasts b JOIN epg_export x USING (broadcast_id)
WHERE {moment:b.start} IS DISTINCT FROM {local:unix_start_time} OR {moment:b.end} IS DISTINCT FROM {local:unix_end_time}
UNION
SELECT broadcast_id, 'program_differs' FROM broadcasts b JOIN epg_export x USING (broadcast_id)
WHERE b.program_id IS DISTINCT FROM x.program_id
UNION
SELECT broadcast_id, 'program_unknown' FROM links ANTI JOIN programs USING (program_id)
UNION
SELECT broadcast_id, 'channel_unknown' FROM links ANTI JOIN channels USING (channel_id)
