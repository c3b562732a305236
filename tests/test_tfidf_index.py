"""Test the incrementally updated TF-IDF index against a full refit in pure Python."""

import math
from collections import Counter
from random import Random

import pytest

from quillwort.jobs import abstracts
from quillwort.models.tfidf_index import TfidfIndex
from quillwort.plans.sizing import create_df_from_rows
from tests.support import make_arrow_table, assert_same_rows, make_source, tuples

DICTIONARY_SIZE = 4


def fit_reference_tfidf(docs):
    totals = Counter(word for _, words in docs.values() for word in words)
    dictionary = sorted(totals, key=lambda word: (-totals[word], word))[
        :DICTIONARY_SIZE
    ]
    for line_id, (doc_id, words) in docs.items():
        terms = [word for word in dictionary if word in words]
        counts = [words.count(word) for word in terms]
        idf = [
            math.log(len(docs) / sum(word in w for _, w in docs.values()))
            for word in terms
        ]
        weights = [n / sum(counts) * weight for n, weight in zip(counts, idf)]
        yield line_id, doc_id, list(
            map(dictionary.index, terms)
        ), counts, weights, terms


def list_files(folder):
    return sorted(folder.rglob("*"))


def test_incremental_updates_match_full_refit(spark, tmp_path, as_if_large):
    def verify_and_reopen(index):
        assert_same_rows(
            index.model.spelled_out(index.documents()), fit_reference_tfidf(docs)
        )
        dictionaries.add(frozenset(index.model.column("word")))
        return TfidfIndex(spark, str(tmp_path))

    rng, docs, dictionaries = Random(1), {}, set()
    index = TfidfIndex(spark, str(tmp_path), DICTIONARY_SIZE)
    for line_ids, vocab, deleted_ids in [
        (range(9), "abcde", "d0 x"),
        (range(14), "efghi", "d1 d2"),
    ]:
        rows = [(n, f"d{n % 3}", rng.choices(vocab, k=n % 7)) for n in line_ids]
        docs = {line_id: doc for line_id, *doc in rows} | docs
        lines = create_df_from_rows(
            spark, "line_id long, doc_id string, words array<string>", rows * 2
        )
        index = verify_and_reopen(index.add(lines))
        docs = {
            line_id: doc
            for line_id, doc in docs.items()
            if doc[0] not in deleted_ids.split()
        }
        index = verify_and_reopen(
            index.withdraw(
                create_df_from_rows(
                    spark, "doc_id string", list(zip(deleted_ids.split()))
                )
            )
        )
    verify_and_reopen(index.compact())
    assert docs and len(dictionaries) > 1


def test_existing_index_can_be_updated_and_queried_without_source(spark, tmp_path):
    def run_maintenance(source=None, **kwargs):
        return abstracts.abstract_index_maintenance(
            spark, source, index=str(tmp_path), **kwargs
        )

    lines = [
        "<doc id=a/1> fern",
        "<doc id=TZ/1> moss",
        "<doc id=Velmitis> 42",
        "<doc id=tz> fern",
    ]
    source = make_source(spark, "corpus_lines", [("abstracts", line) for line in lines])
    assert [row[:2] for row in tuples(run_maintenance(source))] == [
        (0, "a/1"),
        (2, "Velmitis"),
        (3, "tz"),
    ]

    new_rows = [
        (0, "abstracts", "<doc id=b> ignored"),
        (9, "abstracts", "<doc id=a/1> Ivy ivy"),
    ]
    added = {
        "corpus_lines": spark.createDataFrame(
            make_arrow_table("corpus_lines", new_rows)
        )
    }
    run_maintenance(added=added, withdrawn=["tz", "a/1 "])
    files_before = list_files(tmp_path)
    assert_same_rows(
        run_maintenance(doc_ids=["a/1", "a/1", "tz", "Velmitis"]),
        [
            (0, "a/1", [1], ["fern"], [1], [math.log(3)]),
            (2, "Velmitis", [], [], [], []),
            (9, "a/1", [0], ["ivy"], [2], [math.log(3)]),
        ],
    )
    texts = create_df_from_rows(spark, "query_id int, text string", [(1, "ivy")])
    nearest = abstracts.abstract_knn_search(
        spark, None, k=1, texts=texts, model=str(tmp_path)
    )
    assert (
        tuples(nearest) == [(1, 1, "a/1", 0.0)] and list_files(tmp_path) == files_before
    )


def test_stale_writer_is_rejected(spark, tmp_path):
    lines = create_df_from_rows(
        spark, "line_id long, doc_id string, words array<string>", [(1, "a", [])]
    )
    stale_index = TfidfIndex(spark, str(tmp_path))
    stale_index.add(lines)
    with pytest.raises(FileExistsError):
        stale_index.add(lines)
