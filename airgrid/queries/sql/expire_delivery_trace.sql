WITH files AS (
    SELECT *, trace_id = max(trace_id) OVER w OR trace_id = max(trace_id) FILTER (ack = 'P') OVER w
              OR created >= {today} - 3
              OR trace_id IN (SELECT trace_id FROM ott_sent_events WHERE {date:broadcast_date} >= {today} - 1) AS needed,
           (SELECT count(*) FROM ott_sent_events e WHERE e.trace_id = t.trace_id) AS events,
           (SELECT count(*) FROM partner_answers a WHERE a.trace_id = t.trace_id) AS answers
    FROM {sent} t WINDOW w AS (PARTITION BY partner, name_key)
)
SELECT partner, name_key, min(trace_id) FILTER (kept) AS first_kept_id,
       count(*) FILTER (kept) AS files_kept, count(*) FILTER (NOT kept) AS files_deleted,
       sum(if(kept, events, 0))::BIGINT AS events_kept, sum(if(kept, 0, events))::BIGINT AS events_deleted,
       sum(if(kept, answers, 0))::BIGINT AS answers_kept, sum(if(kept, 0, answers))::BIGINT AS answers_deleted
FROM (SELECT *, count(*) FILTER (needed) OVER (PARTITION BY partner, name_key ORDER BY trace_id) > 0 AS kept FROM files)
GROUP BY ALL
