"""DuckDB reference queries for the news jobs at their default settings."""

from quillwort.jobs.corpora_sql import DOCUMENTS, TFIDF

NEWS_WORD_COUNT_TOP = """
SELECT row_number() OVER (ORDER BY count(*) DESC, token)::INT AS rank_no, token, count(*) AS n
FROM (SELECT unnest(string_split(line, ' ')) AS token FROM corpus_lines WHERE corpus = 'news')
GROUP BY token QUALIFY rank_no <= 200
"""

NEWS_DICTIONARY = f"""
WITH {DOCUMENTS}, {TFIDF.format(corpus="news")} SELECT word, idx, occurrences AS n FROM dictionary
"""

NEWS_STREAM_WORD_COUNTS = f"""
WITH {DOCUMENTS}
SELECT word, sum(n)::BIGINT AS n, count(*) AS df FROM terms WHERE corpus = 'news' GROUP BY word
"""
