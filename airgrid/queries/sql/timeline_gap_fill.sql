WITH shown AS (SELECT channel_id AS file_key, * FROM {week})
SELECT file_key AS channel_id, unix_start_time, unix_end_time, unix_end_time - unix_start_time AS duration
FROM {fillers:shown}
