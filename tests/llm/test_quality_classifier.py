import operator
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quillwort.llm.quality_classifier import Network, QualityClassifier
from quillwort.llm.random_indexing import (
    SHAPE_BUCKETS,
    WordVectors,
    _word_and_shape_hashes,
    context_sums,
)
from quillwort.llm.text_batches import Words, mix64
from quillwort.plans.sizing import create_df_from_rows
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_random_text,
    add_conflicting_columns,
)
from tests.support import tuples

LABELS_SCHEMA = "doc_id long, label int"


def test_distributed_vectors_match_local_and_reflect_context_similarity(
    spark, tiny_limits
):
    texts = [f"the {pet} purrs" for pet in ("cat", "kitten")] * 40 + [
        "a van honks",
        "",
        "so to be",
    ] * 90
    vectors = WordVectors.fit(documents(spark, enumerate([*texts, None])))
    sums = context_sums(Words.split(pa.array(texts)), 1 << 15, 64)
    assert np.array_equal(vectors.table, WordVectors.from_sums(sums, 64).table)
    cat, kitten, van = vectors.pool(pa.array(["cat", "kitten", "van"]))[:, :64]
    assert cat @ kitten > 0.99 > 0.5 > cat @ van


def test_context_sums_and_pooling_match_brute_force():
    texts = ["The cat, the CAT and the cat", "cat 42 and", "alone", ""]
    sums = np.zeros((32 + SHAPE_BUCKETS, 8))
    row_indices = {}
    hashes_by_word = {
        w: _word_and_shape_hashes(Words.split(pa.array([w])))
        for t in texts
        for w in t.split()
    }
    for words in map(str.split, texts):
        for i, word in enumerate(words):
            word_hash, shape_hash = hashes_by_word[word][:, 0].tolist()
            row_indices[word] = [word_hash % 32, 32 + shape_hash % SHAPE_BUCKETS]
            for side, neighbours in ((1, words[i + 1 : i + 2]), (2, words[:i][-1:])):
                for context_hash in (
                    n for w in neighbours for n in mix64(hashes_by_word[w] + side).flat
                ):
                    for entry in (
                        int(context_hash) % 16,
                        (int(context_hash) >> 32) % 16,
                    ):
                        sums[row_indices[word], entry // 2] += (-1) ** entry
    assert np.array_equal(
        context_sums(Words.split(pa.array(texts)), 32, 8), sums.ravel()
    )

    vectors = WordVectors.from_sums(sums, 8)
    *pooled, empty_features = vectors.pool(pa.array(texts))
    for words, features in zip(map(str.split, texts), pooled):
        embeddings, n = vectors.table[[row_indices[word] for word in words]], len(words)
        adjacent_similarity = sum(a[0] @ b[0] for a, b in pairwise(embeddings)) / n
        log_repetition = np.log(n / len({row_indices[word][0] for word in words}))
        expected = [
            *embeddings.mean(axis=0).ravel(),
            np.log(1 + n),
            log_repetition,
            adjacent_similarity,
        ]
        assert np.allclose(features, expected, atol=1e-6) and not empty_features.any()


def test_unmatched_labels_do_not_affect_scores(spark):
    docs = documents(
        spark, [(n, make_random_text(Random(n), 9 + n % 2 * 40)) for n in range(30)]
    )
    matched_labels, superset_labels = (
        spark.range(n).selectExpr("id doc_id", "int(id % 2) label") for n in (30, 9000)
    )
    scores = (
        QualityClassifier.fit(docs, labels, 20).score(docs)
        for labels in (matched_labels, superset_labels)
    )
    assert operator.eq(*map(tuples, scores))


def test_gradients_match_finite_differences():
    random = np.random.default_rng(0)
    x = random.normal(size=(9, 3))
    y = random.integers(2, size=9)
    weights = tuple(random.normal(size=shape) for shape in [(3, 4), 4, 4, 1])
    network = Network(np.zeros(3), np.ones(3), weights)

    def compute_loss():
        return np.logaddexp(0, -network.logits(x) * (2 * y - 1)).mean()

    for weight, gradient in zip(weights, network.gradients(x, y)):
        for index in np.ndindex(weight.shape):
            loss_before = compute_loss()
            weight[index] += 1e-7
            assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_temperature_scaling_calibrates_overconfident_network():
    random = np.random.default_rng(1)
    x = random.normal(size=(6000, 20))
    y = (random.random(6000) < 1 / (1 + np.exp(-2 * x[:, 0]))).astype(float)
    network = Network.fit(x[:500], y[:500])
    margins = network.logits(x[500:]) * (2 * y[500:] - 1)
    assert network.temperature > 1
    assert (
        np.logaddexp(0, -margins / network.temperature).mean()
        < np.logaddexp(0, -margins).mean()
    )


def test_held_out_accuracy_with_edge_case_rows(spark):
    random = Random(6)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "$$ "),
        lambda text: text[:12] * 30,
    ]
    texts = [
        make_random_text(random, random.randrange(30, 200), 300) for _ in range(600)
    ]
    texts = [
        corruptions[i % 3](text) if i % 4 == 0 else text for i, text in enumerate(texts)
    ]
    labels = [(i, int(i % 4 > 0)) for i in range(400)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 0),
        (5, 7),
        (9999, 0),
        (-1, 0),
    ]
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (None, texts[1]),
        (1, texts[1]),
        (-3, make_random_text(random, 100_000, 300)),
    ]
    docs = add_conflicting_columns(
        documents(spark, [*enumerate(texts), *edge_case_rows])
    )
    model = QualityClassifier.fit(
        docs,
        create_df_from_rows(spark, LABELS_SCHEMA, labels + edge_case_labels),
        max_examples=300,
    )
    scored_df = model.score(docs)
    assert scored_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS, "score"]
    rows = tuples(scored_df.select("doc_id", "score"))
    scores = dict(rows)
    assert len(rows) == 605 and all(0 <= score <= 1 for _, score in rows)
    assert np.mean([(scores[i] > 0.5) == (i % 4 > 0) for i in range(400, 600)]) > 0.97
    assert (scores[-1], scores[None]) == (scores[-2], scores[1])


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs = documents(spark, [(1, "a b"), (2, None)])
    model = QualityClassifier.fit(
        docs, create_df_from_rows(spark, LABELS_SCHEMA, labels)
    )
    assert tuples(model.score(docs).select("score")) == [(score,), (score,)]


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        QualityClassifier.fit(docs, create_df_from_rows(spark, LABELS_SCHEMA, [(1, 1)]))
        .score(docs)
        .isEmpty()
    )
