SELECT from_source, {key:program_id} AS code_key,
       (sum(count(*)) OVER (PARTITION BY from_source))::BIGINT AS source_rows,
       count(*) AS estimated_rows
FROM epg_record
WHERE from_source IS NOT NULL AND program_id <> '0'
GROUP BY from_source, code_key
QUALIFY estimated_rows * 250 >= source_rows
