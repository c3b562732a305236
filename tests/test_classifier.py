"""Tests of the sparse, distributed text classifier against a dense reference implementation."""

import csv
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest

from quillwort.jobs import studies
from quillwort.models.descent import GradientDescent
from quillwort.models.metrics import confusion_counts, with_metrics
from quillwort.plans.sizing import create_df_from_rows
from quillwort.sources.filesystem import CommitLog
from tests.support import (
    assert_same_rows,
    get_data_dir,
    query_duckdb,
    make_source,
    tuples,
)

SHORT_TRAINING_SETTINGS = {"max_epochs": 4, "rate": 8.0}


def read_studies(folder, corpus):
    lines = query_duckdb(
        folder, f"SELECT line_id, line FROM corpus_lines WHERE corpus = '{corpus}'"
    )
    pattern = re.compile(r'<doc id="([^"]+)">\t.{6}(.*?)</doc>', re.DOTALL)
    return [
        (line_id, match[1], int(match[1][0] == "1"), match[2])
        for line_id, line in tuples(lines)
        if (match := pattern.match(line))
    ]


def fit_dense_reference(folder, **settings):
    optimizer = GradientDescent(**settings)
    train = read_studies(folder, "train")
    test = read_studies(folder, "test")
    term_counts = [
        Counter(map(str.lower, re.findall("[A-Za-z]+", row[3]))) for row in train + test
    ]
    vocabulary = sorted(set().union(*term_counts[: len(train)]))
    n = len(train)
    counts = np.array(
        [[doc_counts.get(word, 0) for word in vocabulary] for doc_counts in term_counts]
    )
    idf = np.log(n / (counts[:n] > 0).sum(axis=0))
    x = counts / counts.sum(axis=1, keepdims=True).clip(1) * idf
    stddev = x[:n].std(axis=0, ddof=1)
    x = (x - x[:n].mean(axis=0)) / np.where(stddev > 0, stddev, 1)

    y, weights = np.array([row[2] for row in train]), np.zeros(len(vocabulary))
    losses, rates = [np.inf], [optimizer.rate]
    while (
        len(losses) <= optimizer.max_epochs
        and (abs(np.diff(losses)) >= optimizer.tolerance).all()
    ):
        margins = x[:n] @ weights
        l2_gradient = optimizer.penalty * weights / n
        losses.append(
            np.mean(np.logaddexp(0, margins) - y * margins) + l2_gradient @ weights / 2
        )
        residuals = (1 + np.tanh(margins / 2)) / 2 - y
        weights = weights - rates[-1] * (residuals @ x[:n] / n + l2_gradient)
        rates.append(rates[-1] * (0.5 if losses[-1] > losses[-2] else 1.1))
    return SimpleNamespace(
        weights=list(zip(vocabulary, weights)),
        epochs=list(zip(range(len(losses)), losses[1:], rates)),
        scored=[(*row, margin) for row, margin in zip(test, x[n:] @ weights)],
    )


def compute_confusion_counts(scored, threshold):
    outcomes = Counter((row[2], row[-1] > threshold) for row in scored)
    return [outcomes[pair] for pair in ((1, True), (0, True), (0, False), (1, False))]


def test_end_to_end_evaluation_on_sample_data(spark, tmp_path):
    source = get_data_dir("sf0.01")
    reference = fit_dense_reference(source)
    tp, fp, tn, fn = compute_confusion_counts(reference.scored, 6)
    f1 = 2 * tp / (2 * tp + fp + fn)
    accuracy = (tp + tn) / len(reference.scored)
    metrics_df = studies.study_classifier_evaluate(spark, source, output=str(tmp_path))
    assert_same_rows(
        metrics_df, [(tp, fp, tn, fn, f1, accuracy, tp / (tp + fp), tp / (tp + fn))]
    )

    reports = {
        part.parent.name: list(
            csv.DictReader(part.read_text(encoding="utf-8").split("\n"))
        )
        for part in tmp_path.glob("*/part-*")
    }
    losses = [float(row["loss"]) for row in reports["epochs"]]
    assert losses == pytest.approx([loss for _, loss, _ in reference.epochs])
    row_counts = [
        len(reports[name]) for name in ("word_ranks", "top_words", "false_positives")
    ]
    assert row_counts == [5, 50, min(fp, 3)]


def test_regularized_weights_match_reference_when_loss_increases(
    spark, awkward, any_size
):
    settings = {"rate": 40.0, "penalty": 3.0, "max_epochs": 7}
    reference = fit_dense_reference(awkward, **settings)
    assert reference.epochs[-1][2] < settings["rate"]
    assert_same_rows(
        studies.study_logreg_weights(spark, awkward, **settings), reference.weights
    )


def test_predictions_include_documents_without_known_words(spark, awkward):
    expected = [
        (*row[:3], row[4], int(row[4] > 6))
        for row in fit_dense_reference(awkward, **SHORT_TRAINING_SETTINGS).scored
    ]
    assert_same_rows(
        studies.study_predictions(spark, awkward, **SHORT_TRAINING_SETTINGS), expected
    )


def test_top_words_are_ranked_by_signed_weight(spark, awkward):
    top_words = sorted(
        fit_dense_reference(awkward, **SHORT_TRAINING_SETTINGS).weights,
        key=lambda row: -round(row[1], 6),
    )[:50]
    expected = [(rank, *row) for rank, row in enumerate(top_words, start=1)]
    assert_same_rows(
        studies.study_top_weighted_words(spark, awkward, **SHORT_TRAINING_SETTINGS),
        expected,
    )


def test_false_positives_are_ordered_by_id(spark, awkward):
    false_positives = [
        row
        for row in fit_dense_reference(awkward, **SHORT_TRAINING_SETTINGS).scored
        if not row[2] and row[4] > 0
    ]
    first_three = sorted(false_positives, key=lambda row: (row[1], row[0]))[:3]
    expected = [
        (rank, *row[:2], row[4], row[3])
        for rank, row in enumerate(first_three, start=1)
    ]
    assert len(false_positives) > 3
    assert_same_rows(
        studies.study_false_positives(
            spark, awkward, threshold=0, **SHORT_TRAINING_SETTINGS
        ),
        expected,
    )


def test_threshold_sweep(spark, awkward):
    scored = fit_dense_reference(awkward, **SHORT_TRAINING_SETTINGS).scored
    counts = [
        (threshold, *compute_confusion_counts(scored, threshold))
        for threshold in range(21)
    ]
    expected = [
        (t, tp, fp, tn, fn, 2 * tp / (2 * tp + fp + fn)) for t, tp, fp, tn, fn in counts
    ]
    assert_same_rows(
        studies.study_threshold_sweep(spark, awkward, **SHORT_TRAINING_SETTINGS),
        expected,
    )


def test_training_resumes_from_checkpoint_and_saves_model(spark, awkward, tmp_path):
    reference = fit_dense_reference(awkward, max_epochs=6)
    output = str(tmp_path)
    studies.study_logreg_resume(spark, awkward, output=output, max_epochs=2)
    epochs_df = studies.study_logreg_resume(spark, awkward, output=output, max_epochs=6)
    assert_same_rows(epochs_df, reference.epochs)
    model_df = CommitLog(spark, f"{output}/model").latest_table()
    assert_same_rows(model_df.select("word", "weight"), reference.weights)
    with pytest.raises(ValueError, match="was written for"):
        studies.study_logreg_resume(spark, awkward, output=output, penalty=1.0)


def test_empty_corpus_yields_no_epochs_and_null_metrics(spark, empty):
    assert studies.study_logreg_resume(spark, empty).count() == 0
    assert studies.study_stream_scoring(spark, empty).count() == 0
    assert studies.study_threshold_sweep(spark, empty).count() == 21
    assert tuples(studies.study_classifier_evaluate(spark, empty)) == [
        (0,) * 4 + (None,) * 4
    ]


def test_model_with_empty_vocabulary_scores_zero(spark):
    rows = [
        ("train", '<doc id="1">\t......42</doc>'),
        ("test", '<doc id="0">\t......a</doc>'),
    ]
    predictions_df = studies.study_predictions(
        spark, make_source(spark, "corpus_lines", rows)
    )
    assert tuples(predictions_df) == [(1, "0", 0, 0.0, 0)]


def test_precision_is_null_without_positive_predictions(spark):
    predictions_df = create_df_from_rows(
        spark, "label int, predicted int", [(1, 0), (0, 0), (0, 0), (0, 0)]
    )
    assert tuples(with_metrics(confusion_counts(predictions_df))) == [
        (0, 0, 3, 1, 0, 0.75, None, 0)
    ]
