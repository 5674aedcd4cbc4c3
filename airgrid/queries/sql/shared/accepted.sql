-- The channel requests that are granted.
SELECT *, nth + (SELECT coalesce(max(channel_id), 0)
                 FROM (SELECT channel_id FROM channel_service UNION SELECT channel_id FROM channels)) AS channel_id,
       nth + (SELECT coalesce(max(service_id), 0) FROM channel_service) AS service_id
FROM (
    SELECT *, row_number() OVER (ORDER BY request_id) AS nth FROM channel_requests r
    WHERE request_id IN (SELECT min(request_id) FROM channel_requests WHERE NOT {blank:channel_name}
                         GROUP BY {key:channel_name})
      AND NOT EXISTS (FROM channel_service WHERE {key:service_name} = {key:r.channel_name}))
