-- The events and fillers of JSON files in file order; withheld marks the files with an untitled event.
SELECT *,
       row_number() OVER (PARTITION BY file_key ORDER BY unix_start_time NULLS FIRST, broadcast_id NULLS FIRST)
           AS position,
       bool_or(NOT is_filler AND title_en IS NULL) OVER (PARTITION BY file_key) AS withheld
FROM (SELECT *, false AS is_filler FROM {ott_events:@}
      UNION ALL BY NAME
      SELECT *, true AS is_filler, false AS deleted FROM {fillers:@})
