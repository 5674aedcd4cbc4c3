WITH titles AS MATERIALIZED (
    SELECT *, {one_byte_each:title} AS letters
    FROM (SELECT genre_id, {key:title_en} AS title, min(program_id) AS program_id FROM programs GROUP BY ALL)
    WHERE length(title) >= 8
)
SELECT genre_id, a.title AS title_a, b.title AS title_b, levenshtein(a.letters, b.letters)::INT AS distance,
       a.program_id AS program_a, b.program_id AS program_b
FROM titles a JOIN titles b USING (genre_id)
WHERE a.title < b.title AND distance <= 2
