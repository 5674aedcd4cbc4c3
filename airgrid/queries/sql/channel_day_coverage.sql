WITH pieces AS (
    SELECT channel_id, midnight::DATE AS air_day, greatest(s - {epoch:midnight}, 0) AS s,
           least(e - {epoch:midnight}, 86400) AS e
    FROM (SELECT *, unnest(range({local:s}::DATE::TIMESTAMP, {local:e}, INTERVAL 1 DAY)) AS midnight FROM {timed})
), stretches AS (
    SELECT *, lead(point) OVER (PARTITION BY channel_id, air_day ORDER BY point) - point AS seconds
    FROM (SELECT DISTINCT channel_id, air_day, unnest([0, s, e, 86400]) AS point FROM pieces)
), depths AS (
    SELECT t.channel_id, t.air_day, point, seconds, count(p.s) AS depth, count(*) FILTER (p.s = point) AS opened
    FROM stretches t
    LEFT JOIN pieces p ON p.channel_id = t.channel_id AND p.air_day = t.air_day AND p.s <= point AND point < p.e
    WHERE seconds IS NOT NULL
    GROUP BY ALL
)
SELECT channel_id, air_day, sum(opened)::BIGINT AS airing_count,
       (sum(seconds) FILTER (depth > 0))::BIGINT AS covered_seconds,
       coalesce(sum(seconds) FILTER (depth > 1), 0)::BIGINT AS double_seconds,
       count(*) FILTER (depth = 0) AS hole_count, coalesce(max(seconds) FILTER (depth = 0), 0) AS longest_hole
FROM depths
GROUP BY ALL
