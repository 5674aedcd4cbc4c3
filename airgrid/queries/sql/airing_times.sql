SELECT broadcast_id, starts AS start_local, ends AS end_local,
       starts - INTERVAL 7 HOUR AS start_utc, ends - INTERVAL 7 HOUR AS end_utc,
       {epoch:starts} AS unix_start_time, {epoch:ends} AS unix_end_time, duration
FROM {pending}
