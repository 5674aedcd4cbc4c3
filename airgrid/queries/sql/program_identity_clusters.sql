WITH RECURSIVE traits AS MATERIALIZED (
    SELECT program_id, 'code' AS kind, {key:program_code} AS text FROM programs
    UNION ALL SELECT program_id, 'en ' || genre_id, {key:title_en} FROM programs
    UNION ALL SELECT program_id, 'vi ' || genre_id, {key:title_vi} FROM programs
), links AS MATERIALIZED (
    SELECT a.program_id AS near, b.program_id AS far FROM traits a JOIN traits b USING (kind, text)
    WHERE NOT {blank:text}
), reached AS (
    SELECT program_id, program_id AS member FROM programs
    UNION
    SELECT program_id, far FROM reached JOIN links ON near = member
)
SELECT program_id, min(member) AS cluster_id, count(*) AS cluster_size,
       coalesce(sum(airings), 0)::BIGINT AS cluster_airings
FROM reached LEFT JOIN (SELECT program_id AS member, count(*) AS airings FROM broadcasts GROUP BY ALL) USING (member)
GROUP BY program_id
