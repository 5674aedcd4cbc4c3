SELECT title_en, new_genre AS genre_id, {fold:title_en} AS folded_title,
       folded_title || '_' || new_genre AS program_code, {key:program_code} AS code_key, airing_count
FROM (SELECT title_en, new_genre, count(*) AS airing_count FROM {repaired:{pending}}
      WHERE coalesce(program_id, '0') = '0' AND title_en IS NOT NULL
      GROUP BY ALL)
