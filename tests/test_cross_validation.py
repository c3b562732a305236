"""Tests of parallel cross-validation against one dense reference model per fold and penalty."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from quillwort.jobs.studies import study_penalty_cross_validation
from quillwort.models import cross_validation
from tests.support import assert_same_rows, get_data_dir, make_source
from tests.test_classifier import read_studies


def compute_held_out_loss(train, held_out, penalty, max_epochs, size):
    term_counts = [
        Counter(map(str.lower, re.findall("[A-Za-z]+", row[3])))
        for row in train + held_out
    ]
    n = len(train)
    y = np.array([row[2] for row in train + held_out])
    totals = sum(term_counts[:n], Counter())
    vocabulary = sorted(totals, key=lambda word: (-totals[word], word))[:size]
    counts = np.array(
        [[doc_counts[word] for word in vocabulary] for doc_counts in term_counts]
    )
    x = (
        counts
        / counts.sum(axis=1, keepdims=True).clip(1)
        * np.log(n / (counts[:n] > 0).sum(0))
    )
    stddev = x[:n].std(axis=0, ddof=1)
    x = (x - x[:n].mean(axis=0)) / np.where(stddev > 0, stddev, 1)
    weights = np.zeros(len(vocabulary))
    rate = 0.5
    previous_loss = np.inf
    for _ in range(max_epochs):
        margins = x[:n] @ weights
        l2_gradient = penalty * weights / n
        loss = (
            np.mean(np.logaddexp(0, margins) - y[:n] * margins)
            + l2_gradient @ weights / 2
        )
        weights = weights - rate * (
            ((1 + np.tanh(margins / 2)) / 2 - y[:n]) @ x[:n] / n + l2_gradient
        )
        if abs(loss - previous_loss) < 0.00005:
            break
        rate = rate * (0.5 if loss > previous_loss else 1.1)
        previous_loss = loss
    margins = x[n:] @ weights
    return np.mean(np.logaddexp(0, margins) - y[n:] * margins)


def compute_expected_rows(
    folder, penalties=(0, 0.5, 50, 5000), folds=5, max_epochs=300, size=20_000
):
    studies, rows = read_studies(folder, "train"), []
    fold_by_study = {row: sum(map(ord, row[1])) % folds for row in studies}
    for penalty in penalties:
        for fold in set(fold_by_study.values()):
            train = [row for row in studies if fold_by_study[row] != fold]
            held_out = [row for row in studies if fold_by_study[row] == fold]
            loss = compute_held_out_loss(train, held_out, penalty, max_epochs, size)
            rows.append((penalty, fold, len(held_out), loss))
    best_penalty = min(
        penalties, key=lambda penalty: sum(n * x for p, _, n, x in rows if p == penalty)
    )
    return [(int(10 * row[0]), *row[1:], row[0] == best_penalty) for row in rows]


def scale_penalty_to_tenths(report_df):
    return report_df.withColumn("penalty", (report_df.penalty * 10).cast("int"))


def test_default_grid_matches_reference_on_sample_data(spark):
    source = get_data_dir("sf0.001")
    report_df = study_penalty_cross_validation(spark, source)
    assert report_df.dtypes[0] == ("penalty", "decimal(10,1)")
    assert_same_rows(scale_penalty_to_tenths(report_df), compute_expected_rows(source))


def test_vocabulary_is_built_per_fold(spark, awkward, as_if_large, monkeypatch):
    monkeypatch.setattr(cross_validation, "DICTIONARY_SIZE", 9)
    settings = {"penalties": (0, 30), "folds": 3, "max_epochs": 3}
    report_df = study_penalty_cross_validation(spark, awkward, **settings)
    assert_same_rows(
        scale_penalty_to_tenths(report_df),
        compute_expected_rows(awkward, size=9, **settings),
    )


def test_assigns_folds_by_code_points_and_breaks_ties_by_lowest_penalty(spark):
    lines = [
        ("train", f'<doc id="{doc_id}">\t......42</doc>')
        for doc_id in ("\U0001f600", "é", "é")
    ]
    report_df = study_penalty_cross_validation(
        spark, make_source(spark, "corpus_lines", lines), penalties=[2, 1, 2]
    )
    fold_sizes = {0x1F600 % 5: 1, 0xE9 % 5: 2}
    expected = [
        (p, *fold, math.log(2), p == 10)
        for p in (10, 20)
        for fold in fold_sizes.items()
    ]
    assert_same_rows(scale_penalty_to_tenths(report_df), expected)


def test_report_is_empty_with_fewer_than_two_folds(spark, empty):
    single_fold_source = make_source(
        spark, "corpus_lines", [("train", '<doc id="1">\t......a</doc>')] * 2
    )
    assert study_penalty_cross_validation(spark, single_fold_source).isEmpty()
    assert study_penalty_cross_validation(spark, empty).isEmpty()
