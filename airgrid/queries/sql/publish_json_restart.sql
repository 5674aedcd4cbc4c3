SELECT service_id, position, broadcast_id, unix_start_time, deleted, trace_id,
       1::BIGINT AS file_count, 1::BIGINT AS trace_count
FROM {due_files} JOIN {due_events} ON file_key = service_id
