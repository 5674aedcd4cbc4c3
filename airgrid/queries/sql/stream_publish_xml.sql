SELECT channel_id, xml_name, count(is_filler) AS event_count, count(*) FILTER (is_filler) AS filler_count,
       coalesce(sum(date_diff('second', start_utc, end_utc)) FILTER (is_filler), 0)::BIGINT AS filler_seconds,
       min(start_utc) AS first_start, max(end_utc) AS last_end
FROM {xml_files} LEFT JOIN {xml_events} USING (channel_id)
GROUP BY ALL
