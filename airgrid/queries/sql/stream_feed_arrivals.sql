SELECT from_source, date_trunc('hour', stamp) AS stamp_hour, count(*) AS version_count,
       count(date_updated) AS correction_count, count(*) FILTER (change_type = 'D') AS withdrawal_count,
       count(*) FILTER (NOT is_valid) AS invalid_count, count(*) FILTER (stamp > starts) AS late_count
FROM {versions}
GROUP BY ALL
