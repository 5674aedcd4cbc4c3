WITH files AS (
    SELECT service_id, s.channel_id, partner, trace_id, purge_flag
    FROM {ott_services} s JOIN {sent} t USING (name_key) WHERE ack = 'P'
), held AS (
    SELECT service_id, partner, e.* FROM files f JOIN ott_sent_events e USING (trace_id)
    WHERE broadcast_id IS NOT NULL AND NOT EXISTS (
        FROM files p WHERE (p.service_id, p.partner) = (f.service_id, f.partner)
                       AND p.purge_flag = 'Y' AND p.trace_id > f.trace_id)
    QUALIFY row_number() OVER (PARTITION BY service_id, partner, broadcast_id ORDER BY trace_id DESC, detail_id DESC) = 1
), s AS (
    FROM held WHERE {date:broadcast_date} BETWEEN {today} - 1 AND {today} + 6 AND change_type_ex IS DISTINCT FROM 'D'
), g AS (
    FROM (SELECT DISTINCT service_id, channel_id, partner FROM files) JOIN {week} USING (channel_id)
    WHERE change_type_ex IS DISTINCT FROM 'D'
)
SELECT service_id, partner, broadcast_id,
       CASE WHEN s.broadcast_id IS NULL THEN 'missing'
            WHEN g.broadcast_id IS NULL THEN 'obsolete'
            WHEN s.unix_start_time IS DISTINCT FROM g.unix_start_time THEN 'retimed'
            WHEN s.unix_end_time IS DISTINCT FROM g.unix_end_time THEN 'retimed'
            WHEN {tidy:s.title_en} IS DISTINCT FROM {tidy:g.title_en} THEN 'retitled'
            WHEN {tidy:s.title_vi} IS DISTINCT FROM {tidy:g.title_vi} THEN 'retitled' END AS drift,
       trace_id, s.unix_start_time AS shown_start, s.unix_end_time AS shown_end, s.title_en AS shown_title_en,
       s.title_vi AS shown_title_vi, g.unix_start_time AS guide_start, g.unix_end_time AS guide_end,
       g.title_en AS guide_title_en, g.title_vi AS guide_title_vi
FROM s FULL JOIN g USING (service_id, partner, broadcast_id)
WHERE drift IS NOT NULL
