SELECT service_id, trace_id, service_name AS channel_name, 'partner_a' AS partner,
       strftime({today} - 1, '%d/%m/%Y') AS from_date, day_count, 'N' AS purge_flag, event_count,
       {now} AS created, 'I' AS ack
FROM {due_files}
