"""DuckDB SQL reference implementations of selected queries, for cross-checking results without sharing any code."""

ARCHIVED_PAGES_SQL = """
WITH hashed AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string(['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, start, 5))::INT + 1]
                        FOR start IN range(1, 160, 5)], '') AS payload_digest,
       if(page_id = response_id, 'response', 'revisit') AS record_type, nullif(response_id, page_id) AS refers_to
FROM hashed
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', unnest(words[:greatest(len(words) - 4, 1)]),
                                      unnest(words[2:greatest(len(words) - 3, 2)]),
                                      unnest(words[3:greatest(len(words) - 2, 3)]),
                                      unnest(words[4:greatest(len(words) - 1, 4)]), unnest(words[5:])) AS shingle
    FROM worded
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""

PHRASE_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM documents,
         unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[.,;:!?\x0A-\x0D]')) AS split(piece)
), suffixes AS MATERIALIZED (
    SELECT lang, [unnest(words), unnest(words[2:]), unnest(words[3:]), unnest(words[4:]), unnest(words[5:])] AS words
    FROM pieces
), counts AS MATERIALIZED (
    SELECT lang, words[:size] AS words, count(*) AS f FROM suffixes, range(1, 6) AS sizes(size)
    WHERE suffixes.words[size] IS NOT NULL GROUP BY ALL HAVING f >= 100
), absorbed AS (
    SELECT lang, words[first:last] AS words, f FROM counts, range(1, 6) AS a(first), range(1, 6) AS b(last)
    WHERE first < last AND last <= len(counts.words) AND last - first + 1 < len(counts.words)
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN absorbed USING (lang, words, f)) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts tail ON tail.lang = c.lang AND tail.words = c.words[k + 1:]
    JOIN (SELECT lang, count(*) AS n FROM suffixes GROUP BY lang) total ON total.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored QUALIFY rank <= 2000
"""
