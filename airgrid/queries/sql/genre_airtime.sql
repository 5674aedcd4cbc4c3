WITH totals AS (
    SELECT (3 - grouping(from_source) - grouping(genre_id) - grouping(guide_day))::INT AS level,
           from_source, genre_id, guide_day, count(*) AS airing_count, sum(e - s)::BIGINT AS air_seconds,
           coalesce(sum(e - s) FILTER (is_rebroadcast = 'Y'), 0)::BIGINT AS rerun_seconds
    FROM {timed}
    GROUP BY ROLLUP (from_source, genre_id, guide_day)
    HAVING count(*) > 0
)
SELECT level, from_source, genre_id, guide_day AS broadcast_date, label_en, airing_count, air_seconds, rerun_seconds,
       air_seconds / sum(air_seconds)
           OVER (PARTITION BY level, if(level > 1, from_source, NULL), if(level > 2, genre_id, NULL)) AS share
FROM totals LEFT JOIN genres USING (genre_id)
