-- When the snapshot was taken, in local time.
TIMESTAMP '2024-01-28 12:00:00'
