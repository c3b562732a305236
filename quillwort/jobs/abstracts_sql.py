"""DuckDB reference queries for the abstract jobs at their default settings.

The k-NN queries use brute-force pairwise comparison, so they are only suitable for small tables.
"""

from quillwort.jobs.corpora_sql import DOCUMENTS, TFIDF

_VECTOR_CTES = f"{DOCUMENTS}, {TFIDF.format(corpus='abstracts')}"

# CTEs for the nearest abstracts to each text in ``corpus`` (excluding self-matches) and the
# majority vote for each k.
_NEIGHBOURS = """
squares AS (
    SELECT docs.corpus, line_id, docs.doc_id, coalesce(sum(tfidf * tfidf), 0) AS square
    FROM docs LEFT JOIN entries USING (line_id) GROUP BY ALL),
dots AS (
    SELECT q.line_id AS query_id, d.line_id, sum(q.tfidf * d.tfidf) AS dot
    FROM entries q JOIN entries d USING (idx)
    WHERE q.corpus = '{corpus}' AND d.corpus = 'abstracts' GROUP BY ALL),
distances AS (
    SELECT q.line_id AS query_id, d.doc_id,
        round(sqrt(greatest(q.square + d.square - 2 * coalesce(dot, 0), 0)), 6) AS distance
    FROM squares q JOIN squares d ON q.line_id <> d.line_id
        LEFT JOIN dots ON dots.query_id = q.line_id AND dots.line_id = d.line_id
    WHERE q.corpus = '{corpus}' AND d.corpus = 'abstracts'),
neighbours AS (
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY distance, doc_id DESC)::INT AS rank_no,
        doc_id, distance
    FROM distances QUALIFY rank_no <= 20),
winners AS (
    SELECT query_id, k::INT AS k, split_part(doc_id, '/', 1) AS category, count(*)::INT AS votes
    FROM neighbours JOIN range(21) AS sizes(k) ON rank_no <= k GROUP BY query_id, k, category
    QUALIFY row_number() OVER (PARTITION BY query_id, k ORDER BY count(*) DESC, min(rank_no)) = 1)
"""

ABSTRACT_IDF = f"WITH {_VECTOR_CTES} SELECT word, idx, df, idf FROM dictionary"

ABSTRACT_TERM_FREQUENCIES = f"""
WITH {_VECTOR_CTES} SELECT line_id, doc_id, idx, word, n, tf FROM entries WHERE corpus = 'abstracts'
"""

ABSTRACT_TFIDF = f"""
WITH {_VECTOR_CTES} SELECT line_id, doc_id, idx, tfidf FROM entries WHERE corpus = 'abstracts'
"""

QUERY_TFIDF = f"""
WITH {_VECTOR_CTES} SELECT line_id AS query_id, idx, word, tfidf FROM entries WHERE corpus = 'queries'
"""

ABSTRACT_WORD_FREQUENCY_MAPS = f"""
WITH {DOCUMENTS},
bags AS (
    SELECT line_id, list(word ORDER BY word) AS keys, list(n / len(words) ORDER BY word) AS shares
    FROM terms JOIN docs USING (line_id, corpus) WHERE corpus = 'abstracts' GROUP BY line_id)
SELECT line_id, coalesce(keys, []) AS distinct_words,
    map(distinct_words, coalesce(shares, [])) AS frequencies
FROM docs LEFT JOIN bags USING (line_id) WHERE corpus = 'abstracts'
"""

ABSTRACT_WORD_PARTNERS = f"""
WITH {_VECTOR_CTES}
SELECT a.word,
    row_number() OVER (PARTITION BY a.word ORDER BY count(*) DESC, b.word)::INT AS rank_no,
    b.word AS partner, count(*) AS n_docs
FROM entries a JOIN entries b USING (line_id, corpus)
WHERE corpus = 'abstracts' AND a.word <> b.word GROUP BY a.word, b.word QUALIFY rank_no <= 10
"""

ABSTRACT_KNN_SEARCH = f"""
WITH {_VECTOR_CTES}, {_NEIGHBOURS.format(corpus="queries")} FROM neighbours WHERE rank_no <= 10
"""

ABSTRACT_KNN_CLASSIFY = f"""
WITH {_VECTOR_CTES}, {_NEIGHBOURS.format(corpus="queries")}
SELECT query_id, category, votes FROM winners WHERE k = 10
"""

ABSTRACT_KNN_LEAVE_ONE_OUT = f"""
WITH {_VECTOR_CTES}, {_NEIGHBOURS.format(corpus="abstracts")}
SELECT split_part(doc_id, '/', 1) AS category, winners.category AS predicted, count(*) AS n_docs
FROM winners JOIN docs ON line_id = query_id WHERE k = 10 GROUP BY 1, 2
"""

ABSTRACT_KNN_ACCURACY_BY_K = f"""
WITH {_VECTOR_CTES}, {_NEIGHBOURS.format(corpus="abstracts")}
SELECT k, avg((split_part(doc_id, '/', 1) = category)::INT) AS accuracy
FROM winners JOIN docs ON line_id = query_id GROUP BY k
"""

ABSTRACT_STORED_INDEX_VOTES = f"""
WITH {_VECTOR_CTES}, {_NEIGHBOURS.format(corpus="queries")},
tallies AS (
    SELECT query_id, split_part(doc_id, '/', 1) AS category, count(*)::INT AS votes,
        arg_min(doc_id, rank_no) AS nearest_doc_id, min(distance) AS nearest_distance
    FROM neighbours WHERE rank_no <= 10 GROUP BY ALL)
SELECT tallies.*, tallies.category = winners.category AS chosen
FROM tallies JOIN winners USING (query_id) WHERE k = 10
"""

_TERM_LISTS = f"""
{_VECTOR_CTES},
abstracts AS (SELECT line_id, doc_id FROM docs WHERE corpus = 'abstracts'),
lists AS (
    SELECT line_id, list(idx ORDER BY idx) AS i, list(word ORDER BY idx) AS w,
        list(n ORDER BY idx) AS c, list(tfidf ORDER BY idx) AS t
    FROM entries GROUP BY line_id)
SELECT line_id, doc_id, coalesce(i, []) AS indexes, coalesce(w, []) AS words,
    coalesce(c, []) AS counts, coalesce(t, []) AS tfidf
FROM abstracts LEFT JOIN lists USING (line_id)
"""

ABSTRACT_LOOKUP_BY_ID = f"""
WITH {_TERM_LISTS}
WHERE doc_id IN (SELECT min(doc_id) FROM abstracts GROUP BY split_part(doc_id, '/', 1))
"""

ABSTRACT_INDEX_MAINTENANCE = f"""
WITH corpus_lines AS (FROM main.corpus_lines WHERE NOT regexp_matches(line, '^<doc id=TZ[/>]')),
{_TERM_LISTS}
"""
