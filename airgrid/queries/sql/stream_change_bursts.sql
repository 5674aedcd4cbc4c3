WITH changes AS (FROM {airings} WHERE channel_id <> 0),
instants AS (SELECT DISTINCT channel_id, date_inserted FROM changes),
openings AS (
    SELECT a.channel_id, a.date_inserted AS first_change
    FROM instants a
    ANTI JOIN instants b ON b.channel_id = a.channel_id AND b.date_inserted < a.date_inserted
                        AND b.date_inserted >= a.date_inserted - INTERVAL 30 MINUTE
)
SELECT c.channel_id, first_change, max(date_inserted) AS last_change, count(*) AS row_count,
       min(guide_day) AS first_day, max(guide_day) AS last_day
FROM changes c ASOF JOIN openings o ON c.channel_id = o.channel_id AND date_inserted >= first_change
GROUP BY ALL
