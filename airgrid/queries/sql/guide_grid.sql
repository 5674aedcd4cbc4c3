WITH slots AS (
    SELECT slot_start, {epoch:slot_start} AS opens
    FROM range({today}::TIMESTAMP, ({today} + 7)::TIMESTAMP, INTERVAL 30 MINUTE) t(slot_start)
), cells AS (
    SELECT channel_id, slot_start, broadcast_id, title_vi,
           least(e, opens + 1800) - greatest(s, opens) AS seconds_covered,
           count(*) OVER (PARTITION BY channel_id, slot_start) AS airing_count
    FROM {timed} JOIN slots ON s < opens + 1800 AND e > opens
    QUALIFY row_number() OVER (PARTITION BY channel_id, slot_start ORDER BY seconds_covered DESC, s, broadcast_id) = 1
)
SELECT c.*, b.broadcast_id IS NOT NULL AS continued
FROM cells c LEFT JOIN cells b ON b.broadcast_id = c.broadcast_id AND b.slot_start = c.slot_start - INTERVAL 30 MINUTE
