WITH own_services AS (FROM channel_service WHERE feed_source = 'HDVN')
SELECT site_id, page_id, count(*) AS showing_count,
       min(showing_time) AS first_showing, max(showing_time) AS last_showing
FROM (WITH channel_service AS (FROM own_services) FROM {web_schedule})
JOIN {airings} USING (broadcast_id)
WHERE guide_day <= {today} + 1
GROUP BY ALL
