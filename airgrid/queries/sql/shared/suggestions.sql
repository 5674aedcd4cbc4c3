-- The channel names that resolve to no service, each with the nearest service if one is near.
WITH names AS (
    SELECT {key:channel_name} AS name_key, count(*) AS airing_count FROM {repaired:{versions}}
    WHERE is_current AND lacks_channel AND named_channel IS NULL AND NOT {blank:channel_name}
    GROUP BY ALL
), services AS (
    SELECT service_id, channel_id, {key:service_name} AS service_key FROM channel_service
)
SELECT name_key, airing_count, service_id, channel_id,
       levenshtein({one_byte_each:name_key}, {one_byte_each:service_key})::INT AS distance
FROM names LEFT JOIN services ON levenshtein({one_byte_each:name_key}, {one_byte_each:service_key}) <= 2
QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY distance, channel_id, service_id) = 1
