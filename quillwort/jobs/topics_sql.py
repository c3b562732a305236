"""DuckDB reference queries for the topic jobs with their default parameters."""

TOPIC_SLICE_TOTALS = """
SELECT slice_name, coalesce(total, 0)::BIGINT AS total
FROM (
    SELECT sum(n) FILTER (doc_id = 18 AND topic = 17) AS doc_topic,
        sum(n) FILTER (doc_id = 18 AND topic BETWEEN 17 AND 45) AS doc_topic_range,
        sum(n) AS "all",
        sum(n) FILTER (topic = 17) AS topic,
        sum(n) FILTER (topic IN (17, 23)) AS topic_list,
        sum(n) FILTER (topic BETWEEN 0 AND 98 AND topic % 2 = 0) AS even_topics
    FROM topic_counts)
UNPIVOT INCLUDE NULLS (total FOR slice_name IN (COLUMNS(*)))
"""

TOPIC_WORD_COUNTS = """
SELECT word, sum(n)::BIGINT AS total FROM topic_counts WHERE topic = 15
GROUP BY word HAVING total <> 0
"""

WORD_DOMINANT_TOPIC = """
SELECT word, topic, sum(n)::BIGINT AS total FROM topic_counts GROUP BY word, topic
QUALIFY row_number() OVER (PARTITION BY word ORDER BY total DESC, topic) = 1
"""

TOPIC_PEAK_WORD = """
SELECT topic, word, sum(n)::BIGINT AS total FROM topic_counts GROUP BY topic, word
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY total DESC, word) = 1
"""

DOC_TOPIC_VECTORS = """
WITH totals AS (
    SELECT doc_id, topic, sum(n)::BIGINT AS n FROM topic_counts
    WHERE topic BETWEEN 0 AND 99 GROUP BY doc_id, topic),
vectors AS (
    SELECT doc_id, [coalesce(by_topic[t], 0) FOR t IN range(100)] AS counts, total
    FROM (
        SELECT doc_id, map(list(topic), list(n)) AS by_topic, sum(n) AS total
        FROM totals GROUP BY doc_id))
SELECT doc_id, counts, CASE WHEN total <> 0 THEN [n / total FOR n IN counts] END AS shares,
    [(n > 0)::INT FOR n IN counts] AS present,
    [t::INT FOR t IN range(100) IF counts[t + 1] <> 0] AS nonzero_topics
FROM vectors
"""

WORD_COOCCURRENCE = """
WITH contained AS (SELECT DISTINCT doc_id, word FROM topic_counts WHERE n > 0)
SELECT a.word AS word_a, b.word AS word_b, count(*) AS n_docs
FROM contained a JOIN contained b USING (doc_id) WHERE a.word <= b.word GROUP BY ALL
"""
