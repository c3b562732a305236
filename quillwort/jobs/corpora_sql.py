"""DuckDB reference queries for the corpus parsing jobs, plus CTEs shared with other queries."""

DOCUMENTS = r"""
tagged AS (
    SELECT line_id, corpus, unnest(CASE
        WHEN corpus = 'abstracts'
            THEN regexp_extract(line, '(?s)^<doc id=([^>]+)> (.*)', ['doc_id', 'text'])
        WHEN corpus IN ('train', 'test')
            THEN regexp_extract(
                line, '(?s)^<doc id="([^"]+)">\t.{6}(.*?)</doc>', ['doc_id', 'text'])
        WHEN corpus = 'news'
            THEN regexp_extract(line, '(?s)^<doc id="([^"]+)" url=.*?">(.*)', ['doc_id', 'text'])
        WHEN corpus = 'queries' THEN {'doc_id': 'query', 'text': line} END)
    FROM corpus_lines),
docs AS MATERIALIZED (
    SELECT *, [lower(word) FOR word IN regexp_extract_all(text, '[A-Za-z]+')] AS words
    FROM tagged WHERE doc_id <> ''),
terms AS MATERIALIZED (
    SELECT corpus, line_id, doc_id, word, count(*) AS n
    FROM (SELECT corpus, line_id, doc_id, unnest(words) AS word FROM docs) GROUP BY ALL)
"""

# Builds the vocabulary from ``corpus`` and uses it to compute TF-IDF weights for all documents.
TFIDF = """
dictionary AS MATERIALIZED (
    SELECT word, row_number() OVER (ORDER BY sum(n) DESC, word)::INT - 1 AS idx,
        sum(n)::BIGINT AS occurrences, count(*) AS df,
        ln((SELECT count(*) FROM docs WHERE corpus = '{corpus}') / count(*)) AS idf
    FROM terms WHERE corpus = '{corpus}' GROUP BY word QUALIFY idx < 20000),
entries AS MATERIALIZED (
    SELECT *, tf * idf AS tfidf
    FROM (
        SELECT *, n / sum(n) OVER (PARTITION BY line_id) AS tf
        FROM terms JOIN dictionary USING (word)))
"""

CORPUS_PARSE_DOCUMENTS = f"""
WITH {DOCUMENTS}
SELECT line_id, corpus, doc_id, text, len(words)::INT AS n_words FROM docs WHERE corpus <> 'queries'
"""

QUERY_WORD_POSITIONS = f"""
WITH {DOCUMENTS}
SELECT line_id AS query_id, unnest(range(len(words)))::INT AS pos, unnest(words) AS word
FROM docs WHERE corpus = 'queries'
"""
