WITH slots AS (
    SELECT *, count(*) OVER (PARTITION BY guide_day, channel_id) AS size
    FROM (SELECT DISTINCT guide_day, channel_id, s, program_id FROM {timed} WHERE program_id IS NOT NULL)
)
SELECT guide_day AS broadcast_date, a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS shared_count,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM slots a JOIN slots b USING (guide_day, s, program_id)
WHERE a.channel_id < b.channel_id
GROUP BY guide_day, a.channel_id, b.channel_id, a.size, b.size
HAVING shared_count >= 3 AND similarity >= 0.5
