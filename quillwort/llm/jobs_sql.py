"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORDS = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

DOCUMENT_NEAR_DUPLICATES = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WORDS.format(_ASCII_LOWER)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', first, second) AS shingle
    FROM (
        SELECT doc_id, len(words) AS n, unnest(words) AS first, unnest(words[2:]) AS second
        FROM worded
    )
    WHERE second IS NOT NULL OR n = 1
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

DOCUMENT_QUALITY_VERDICTS = rf"""
WITH parts AS (
    SELECT doc_id, text, {_WORDS.format("text")} AS words,
        [line FOR line IN string_split(text, chr(10)) IF len({_WORDS.format("line")}) > 0] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
phrases AS (
    SELECT doc_id, unnest(range(len(words))) AS start,
        unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third
    FROM parts
),
recurring AS (
    SELECT doc_id, start FROM phrases WHERE third IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, first, second, third) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM recurring) GROUP BY 1
),
measured AS (
    SELECT doc_id, text, lines, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(covered.n, 0) AS n_repeat_words
    FROM parts LEFT JOIN covered USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    NOT base_failed
        AND 100 * n_symbols <= 5 * length(text)
        AND 100 * n_dup_lines <= 50 * len(lines)
        AND word_chars BETWEEN 2 * n_words AND 20 * n_words
        AND 100 * len(regexp_extract_all(text, '\p{{Lu}}')) <= 35 * length(text)
        AND 100 * len(regexp_extract_all(text, '[0-9]')) <= 50 * length(text) AS kept
FROM measured
"""

EMBEDDING_TOP_MATCHES = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""

DOCUMENT_JACCARD_COMPONENTS = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WORDS.format(_ASCII_LOWER)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', first, second, third) AS shingle
    FROM (
        SELECT doc_id, unnest(range(len(words))) AS start,
            unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third
        FROM worded
    )
    WHERE third IS NOT NULL OR start = 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 90 * (x.n + y.n - shared.n)
),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
