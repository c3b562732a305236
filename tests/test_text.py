from collections import Counter

import pytest
from pyspark.sql import functions as F

from quillwort.functions.text import words
from quillwort.jobs import abstracts, news, news_sql
from quillwort.models.tfidf import TfidfModel
from quillwort.operators.cooccurrence import pair_counts
from quillwort.operators.neighbours.documents import nearest_documents
from quillwort.operators.word_counts import estimate_frequent_words
from quillwort.plans.sizing import create_df_from_rows
from tests.support import (
    assert_same_rows,
    get_data_dir,
    query_duckdb,
    get_physical_plan,
    tuples,
)


def documents(spark, *texts):
    rows = [(doc_id, text.split()) for doc_id, text in enumerate(texts)]
    return create_df_from_rows(spark, "id int, words array<string>", rows)


def assert_estimates_within_bounds(estimates, exact_counts, min_support):
    total = sum(exact_counts.values())
    assert {
        word for word, n in exact_counts.items() if n >= min_support * total
    } <= set(estimates)
    for word, estimate in estimates.items():
        assert exact_counts[word] >= min_support * total / 2
        assert abs(estimate - exact_counts[word]) <= min_support * total / 4


def test_dictionary_breaks_ties_alphabetically_and_tf_ignores_unknown_words(spark):
    corpus = documents(spark, "z z z c", "z b a", "c", "", "b")
    model = TfidfModel.fit(corpus, size=2)
    dictionary = model.dictionary.select("word", "idx", "df", "n_documents")
    assert_same_rows(dictionary, [("z", 0, 2, 5), ("b", 1, 2, 5)])
    expected_tf = [(0, "z", 1.0), (1, "z", 0.5), (1, "b", 0.5), (4, "b", 1.0)]
    assert_same_rows(model.entries(corpus).select("id", "word", "tf"), expected_tf)


def test_vectorization_does_not_shuffle(spark):
    corpus = documents(spark, "a b", "b c")
    assert "Exchange hashpartitioning" not in get_physical_plan(
        TfidfModel.fit(corpus).entries(corpus)
    )


def test_fit_rejects_oversized_dictionary(spark):
    with pytest.raises(ValueError, match="dictionary holds"):
        TfidfModel.fit(documents(spark, "a"), size=10**9)


def test_saved_dictionary_vectorizes_new_documents(spark, awkward, tmp_path):
    abstracts.abstract_tfidf(spark, awkward, output=str(tmp_path))
    loaded_model = TfidfModel(spark.read.parquet(str(tmp_path / "dictionary")))
    expected_df = (
        abstracts.abstract_idf(spark, awkward)
        .filter("word = 'ba'")
        .select("idx", "idf")
    )
    entries = loaded_model.entries(documents(spark, "ba zzz"))
    assert_same_rows(entries.select("idx", "tfidf"), tuples(expected_df))


def test_pair_counts_include_self_pairs(spark):
    bags = [[1, 2, 4, 5], [1, 2, 5], [2, 3, 5], []]
    expected = Counter((a, b) for bag in bags for a in bag for b in bag if a <= b)
    counts = pair_counts(
        create_df_from_rows(spark, "words array<int>", list(zip(bags))), "words"
    )
    assert_same_rows(counts, [(*pair, n) for pair, n in expected.items()])


def test_frequent_word_estimates_within_bounds_when_cardinality_exceeds_counters(spark):
    word_expr = "if(id % 2 = 0, 'rare' || id, 'common' || int(exp(pmod(hash(id), 9973) / 1300)))"
    corpus = spark.range(0, 200_000, 1, 8).selectExpr(f"array({word_expr}) AS words")
    exact_counts = dict(tuples(corpus.groupBy(F.col("words")[0]).count()))
    estimates = dict(tuples(estimate_frequent_words(corpus, 0.004)))
    assert len(estimates) > 10
    assert_estimates_within_bounds(estimates, exact_counts, 0.004)


def test_frequent_news_word_estimates_within_bounds(spark, awkward, empty):
    for source in (get_data_dir("sf0.01"), awkward, empty):
        counts = query_duckdb(source, news_sql.NEWS_STREAM_WORD_COUNTS).select(
            ["word", "n"]
        )
        estimates_df = news.news_frequent_words_approx(spark, source)
        assert_estimates_within_bounds(
            dict(tuples(estimates_df)), dict(tuples(counts)), 0.001
        )


def test_tfidf_and_knn_compose_on_custom_dataframe(spark):
    rows = [
        (1, "a", "red fox"),
        (2, "b", "Red fox, red den"),
        (3, "c", None),
        (4, "d", "owl"),
    ]
    articles = create_df_from_rows(spark, "id bigint, name string, body string", rows)
    corpus = articles.select("id", "name", words("body").alias("words"))
    vectors = TfidfModel.fit(corpus).vectors(corpus)
    neighbours = nearest_documents(vectors, vectors, k=1, skip_self=True)
    assert tuples(neighbours.select("query", "name")) == [
        (1, "b"),
        (2, "a"),
        (3, "a"),
        (4, "c"),
    ]
