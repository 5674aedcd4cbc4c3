-- The last file per partner and name.
SELECT *, count(*) OVER (PARTITION BY partner, name_key) AS file_count FROM {sent}
QUALIFY trace_id = max(trace_id) OVER (PARTITION BY partner, name_key)
