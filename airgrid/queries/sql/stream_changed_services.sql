WITH pairs AS (SELECT *, unnest((SELECT list(DISTINCT partner) FROM ott_trace)) AS partner FROM {ott_services})
SELECT service_id, partner, count(*) AS unsent_count, count(*) FILTER (change_type_ex = 'D') AS deleted_count,
       min(date_inserted) AS oldest_change, max(date_inserted) AS newest_change
FROM pairs JOIN {week} USING (channel_id) LEFT JOIN {last_files} USING (partner, name_key)
WHERE created IS NULL OR date_inserted > created
GROUP BY ALL
