SELECT broadcast_id, file_id, feed, state, start_day AS start_date FROM {pending}
