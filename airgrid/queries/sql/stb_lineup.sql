WITH listed AS (
    SELECT DISTINCT zap.stb_type, zap.zap_number, service_id, channel_id, service_name
    FROM (SELECT *, unnest(zaps) AS zap FROM channel_service WHERE sat_enabled = 'Y')
    WHERE zap.stb_type IS NOT NULL AND zap.zap_number IS NOT NULL
), titles AS (
    SELECT channel_id, [t.title FOR t IN texts IF t.lang = 'vi'][1] AS vi,
           [t.title FOR t IN texts IF t.lang = 'en'][1] AS en
    FROM channels
)
SELECT stb_type, zap_number, service_id, channel_id,
       dense_rank() OVER (PARTITION BY stb_type ORDER BY zap_number) AS position,
       count(*) OVER (PARTITION BY stb_type, zap_number) > 1 AS clash,
       if({blank:vi}, service_name, vi) AS title_vi, if({blank:en}, service_name, en) AS title_en
FROM listed LEFT JOIN titles USING (channel_id)
