-- Trace rows with the match key of their name.
SELECT *, {key:channel_name} AS name_key FROM ott_trace
