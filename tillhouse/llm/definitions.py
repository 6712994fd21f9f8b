"""Brute-force DuckDB reference implementations of the query logic that can be expressed in SQL."""

_CONNECTED_COMPONENTS_SQL = """
reached(id, least) USING KEY (id) AS (
    SELECT id, id FROM nodes
    UNION ALL
    SELECT links.other, min(reached.least)
    FROM reached JOIN links USING (id) JOIN recurring.reached known ON known.id = links.other
    WHERE reached.least < known.least
    GROUP BY links.other
)"""

NEAR_DUPLICATE_TEXTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id AS id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
nodes AS (
    SELECT id, if(len(words) < 2, words, list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))
               AS shingles
    FROM worded
),
postings AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM nodes),
links AS (
    SELECT one.id, other.id AS other
    FROM postings one JOIN postings other USING (shingle)
    GROUP BY one.id, other.id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),{_CONNECTED_COMPONENTS_SQL}
SELECT id AS doc_id, len(shingles) AS n_shingles, least AS component_id, id = least AS kept
FROM nodes JOIN reached USING (id)
"""

NEAR_DUPLICATE_VECTORS_SQL = f"""
WITH RECURSIVE nodes AS (SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings),
usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x <> 0]) > 0
),
comparable AS MATERIALIZED (
    SELECT one.id, other.id AS other, one.vector, other.vector AS other_vector
    FROM usable one JOIN usable other ON one.label = other.label AND len(one.vector) = len(other.vector)
),
links AS (
    SELECT id, other FROM comparable WHERE id <> other AND list_cosine_similarity(vector, other_vector) >= 0.98
),{_CONNECTED_COMPONENTS_SQL}
SELECT id AS vec_id, count(other) AS n_links, least AS component_id, id = least AS kept
FROM reached LEFT JOIN links USING (id)
GROUP BY id, least
"""

TEXT_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
               AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents
),
windows AS (
    SELECT doc_id, unnest([{'place': i, 'passage': words[i:i + 4]} FOR i IN range(1, len(words) - 3)], max_depth := 2)
    FROM split
),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""
