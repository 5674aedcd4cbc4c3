WITH merged AS (
    SELECT program_id, program_code, min(program_id) OVER (PARTITION BY {key:program_code}) AS survivor_id,
           (SELECT count(*) FROM broadcasts b WHERE b.program_id = p.program_id) AS broadcasts_moved,
           (SELECT count(*) FROM epg_export x WHERE x.program_id = p.program_id) AS export_rows_moved
    FROM programs p
)
SELECT *, (sum(broadcasts_moved) OVER (PARTITION BY survivor_id))::BIGINT AS survivor_broadcasts
FROM merged
QUALIFY program_id <> survivor_id
