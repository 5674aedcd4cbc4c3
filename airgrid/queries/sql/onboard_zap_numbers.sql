WITH boxes AS (
    SELECT stb_type, coalesce(max(zap_number), 0) AS highest
    FROM (SELECT unnest(zaps, recursive := true) FROM channel_service)
    WHERE stb_type IS NOT NULL
    GROUP BY ALL
)
SELECT request_id, box.stb_type, box.highest + nth AS zap_number, channel_id, channel_name AS service_name, service_type
FROM (SELECT *, unnest((SELECT list(boxes) FROM boxes)) AS box FROM {accepted})
