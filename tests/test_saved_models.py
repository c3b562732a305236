"""Tests that jobs can run inference from a saved model without training data or refitting."""

import json
import math

import pytest

from quillwort.jobs import abstracts, studies
from quillwort.sources.tables import read_table
from tests.support import assert_same_rows, make_source, tuples

ABSTRACTS = [
    ("abstracts", "<doc id=a/1> fern fern moss"),
    ("abstracts", "<doc id=a/1> 42"),
    ("abstracts", "<doc id=A/1> moss"),
    ("abstracts", "<doc id=b/2> fern"),
]


def test_lookup_matches_ids_exactly_and_keeps_empty_documents(spark):
    source = make_source(spark, "corpus_lines", ABSTRACTS)
    doc_ids = ["a/1", "a/1", "b/2 ", "c"]
    weights = [2 / 3 * math.log(2), 1 / 3 * math.log(2)]
    assert_same_rows(
        abstracts.abstract_lookup_by_id(spark, source, doc_ids=doc_ids),
        [
            (0, "a/1", [0, 1], ["fern", "moss"], [2, 1], weights),
            (1, "a/1", [], [], [], []),
        ],
    )


def test_votes_use_saved_index_without_original_corpus(spark, tmp_path):
    source = make_source(spark, "corpus_lines", [("queries", "Fern"), *ABSTRACTS])
    expected_distance = round(math.sqrt(2) / 3 * math.log(2), 6)
    votes_df = abstracts.abstract_stored_index_votes(
        spark, source, k=3, output=str(tmp_path)
    )
    assert_same_rows(
        votes_df,
        [(0, "a", 2, "a/1", expected_distance, True), (0, "b", 1, "b/2", 0.0, False)],
    )
    query_source = make_source(spark, "corpus_lines", [("queries", "Fern")])
    votes_df = abstracts.abstract_stored_index_votes(
        spark, query_source, k=2, model=str(tmp_path)
    )
    assert_same_rows(
        votes_df,
        [(0, "a", 1, "a/1", expected_distance, False), (0, "b", 1, "b/2", 0.0, True)],
    )


def test_screening_with_saved_classifier(spark, awkward, tmp_path):
    train_params = {"max_epochs": 3, "rate": 8.0}
    model_path = str(tmp_path)
    screened_df = studies.study_saved_model_screening(
        spark, awkward, output=model_path, **train_params
    )
    assert {corpus for _, corpus, *_ in tuples(screened_df)} == {
        "test",
        "abstracts",
        "news",
    }
    expected_df = studies.study_predictions(spark, awkward, **train_params).drop(
        "label"
    )
    assert_same_rows(
        screened_df.filter("corpus = 'test'").drop("corpus"), expected_df.toArrow()
    )
    assert tuples(spark.read.parquet(f"{model_path}/predictions")) == tuples(
        screened_df
    )

    inference_source = {
        "corpus_lines": read_table(spark, awkward, "corpus_lines").filter(
            "corpus != 'train'"
        )
    }
    rescored_df = studies.study_saved_model_screening(
        spark, inference_source, model=model_path, corpora=["news"] * 2
    )
    assert tuples(rescored_df) == tuples(screened_df.filter("corpus = 'news'"))


def test_screening_without_training_documents_returns_zero_margins(spark):
    source = make_source(spark, "corpus_lines", ABSTRACTS[:1])
    screened_df = studies.study_saved_model_screening(spark, source)
    assert tuples(screened_df) == [(0, "abstracts", "a/1", 0.0, 0)]
