SELECT service_id, channel_id, count(broadcast_id) AS event_count, count(*) FILTER (untitled) AS untitled_count,
       untitled_count > 0 AS withheld,
       count(*) FILTER (untitled AND change_type_ex IS DISTINCT FROM 'D') > 0 AS withheld_without_deleted,
       first(broadcast_id ORDER BY s NULLS FIRST, broadcast_id) FILTER (untitled) AS first_untitled_id
FROM {ott_services}
LEFT JOIN (SELECT *, {blank:title_en} AND {blank:title_vi} AS untitled FROM {week}) USING (channel_id)
GROUP BY service_id, channel_id
