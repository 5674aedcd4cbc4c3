SELECT partner, name_key, file_count, trace_id AS last_trace_id, ack AS last_ack,
       created AS last_created, last_processed
FROM {last_files}
LEFT JOIN (SELECT partner, name_key, max(created) AS last_processed FROM {sent} WHERE ack = 'P' GROUP BY ALL)
    USING (partner, name_key)
