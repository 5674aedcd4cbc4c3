WITH pieces AS (
    SELECT program_id, 'director' AS credit, unnest(string_split(director, ',')) AS piece FROM programs
    UNION ALL
    SELECT program_id, 'cast', unnest(string_split(cast_list, ',')) FROM programs
)
SELECT person, credit, count(DISTINCT program_id) AS program_count, count(broadcast_id) AS airing_count,
       first(broadcast_id ORDER BY s NULLS LAST, broadcast_id) AS next_id, min(s) AS next_start
FROM (SELECT DISTINCT program_id, credit, {key:{tidy:piece}} AS person FROM pieces WHERE NOT {blank:piece})
LEFT JOIN {upcoming} USING (program_id)
GROUP BY ALL
