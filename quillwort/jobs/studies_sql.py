"""DuckDB reference queries for the study classifier's features. Training has no SQL equivalent."""

from quillwort.jobs.corpora_sql import DOCUMENTS, TFIDF

_STATS_CTES = f"""
{DOCUMENTS}, {TFIDF.format(corpus="train")},
sums AS (
    SELECT word, idx, sum(tfidf) AS total, sum(tfidf * tfidf) AS squares,
        (SELECT count(*) FROM docs WHERE corpus = 'train') AS size
    FROM entries WHERE corpus = 'train' GROUP BY word, idx),
stats AS (
    SELECT word, idx, total, total / size AS mean,
        if(squares > 0, sqrt((squares - total * mean) / (size - 1)), 1) AS scale
    FROM sums)
"""

STUDY_DICTIONARY_LOOKUP = f"""
WITH {_STATS_CTES}
SELECT word, coalesce(idx, -1) AS idx
FROM (SELECT unnest(['applicant', 'and', 'attack', 'protein', 'car']) AS word)
    LEFT JOIN dictionary USING (word)
"""

STUDY_FEATURE_STATS = f"WITH {_STATS_CTES} FROM stats"

STUDY_STANDARDIZED_FEATURES = f"""
WITH {_STATS_CTES}
SELECT line_id, word, (tfidf - mean) / scale AS z, (0 - mean) / scale AS z_absent
FROM entries JOIN stats USING (word) WHERE corpus = 'test'
"""
