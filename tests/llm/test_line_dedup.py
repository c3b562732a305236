from random import Random

import numpy as np
import pytest

from quillwort.llm import line_dedup, set_joins
from quillwort.llm.line_dedup import dedup_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    apply_random_edits,
    is_similar,
    tokenize_lowercase,
    make_random_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def brute_force_line_dedup(texts, percent):
    seen_token_sets = []
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), []
        for line_no, line in enumerate(lines):
            tokens = set(tokenize_lowercase(line))
            if any(is_similar(tokens, other, percent) for other in seen_token_sets):
                removed.append(line_no)
            seen_token_sets.append(tokens)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, deduped_text, len(lines), removed


def make_borderline_corpus():
    """Generate documents with line variants of many lengths, above and below the similarity threshold."""
    random, lines = Random(3), [""] * 30 + ["A very common line"] * 200
    for n_words in (1, 4, 5, 9, 20, 62, 70, 130, 400):
        base = make_random_text(random, n_words)
        lines += [
            apply_random_edits(random, base, random.randrange(2 + n_words // 3))
            for _ in range(50)
        ]
    lines += [
        make_random_text(random, random.randrange(3, 12), vocabulary=14)
        for _ in range(200)
    ]
    long_line = make_random_text(random, 30_000, vocabulary=10**6)
    lines += [long_line, apply_random_edits(random, long_line, 500)]
    random.shuffle(lines)
    return ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]


def test_dedup_lines_matches_brute_force(spark):
    texts = make_borderline_corpus()
    assert_same_rows(
        dedup_lines(documents(spark, enumerate(texts))),
        brute_force_line_dedup(texts, 80),
    )


@pytest.mark.parametrize("percent", [65, 80])
def test_finds_all_matches_with_large_posting_lists_and_few_counters(
    spark, percent, tiny_limits, as_if_large
):
    texts = make_borderline_corpus()
    deduped_df = dedup_lines(
        documents(spark, enumerate(texts)), percent / 100, counters=64
    )
    assert_same_rows(deduped_df, brute_force_line_dedup(texts, percent))


@pytest.mark.parametrize("percent", [50, 80])
def test_second_token_blocking_finds_all_short_line_matches(
    spark, percent, monkeypatch
):
    monkeypatch.setattr(set_joins, "TILE_LOAD", 2)
    random = Random(percent)
    lengths = random.choices([1, 2, 3, 4, 5, 8, 9, 16, 25], k=900)
    texts = [make_random_text(random, n_words, vocabulary=24) for n_words in lengths]
    deduped_df = dedup_lines(documents(spark, enumerate(texts)), percent / 100)
    assert_same_rows(deduped_df, brute_force_line_dedup(texts, percent))


def test_candidate_pairs_scale_near_linearly_with_fixed_vocabulary(spark, monkeypatch):
    pair_count = spark.sparkContext.accumulator(0)

    def in_tiles_spy(members, kernel, *args):
        def counting_kernel(tiles):
            _, tile_indices, tile_sizes = np.unique(
                tiles["tile"], return_inverse=True, return_counts=True
            )
            pair_count.add(
                int(tile_sizes[tile_indices][np.asarray(tiles["is_probe"])].sum())
            )
            return kernel(tiles)

        return set_joins.in_tiles(members, counting_kernel, *args)

    def count_candidate_pairs(n_lines):
        random = Random(4)
        initial_count = pair_count.value
        lines = [make_random_text(random, 9, vocabulary=600) for _ in range(n_lines)]
        texts = [*lines, *(f"{line} extra" for line in lines[::50])]
        emptied_df = dedup_lines(documents(spark, enumerate(texts))).filter("text = ''")
        assert_same_rows(
            emptied_df.select("doc_id"), [(n,) for n in range(n_lines, len(texts))]
        )
        return pair_count.value - initial_count

    monkeypatch.setattr(set_joins, "TILE_LOAD", 8)
    monkeypatch.setattr(line_dedup, "in_tiles", in_tiles_spy)
    assert count_candidate_pairs(15_000) < 15 * count_candidate_pairs(1500)


def test_handles_edge_case_rows(spark):
    cases = [
        (1, "a b c d\n\n \nA B\tC d e\na b c", "a b c d\n\n \na b c", 5, [3]),
        (2, None, None, 0, []),
        (3, "", "", 1, []),
        (4, "d c b a a", "", 1, [0]),
        (5, "twice\ntwice", "twice", 2, [1]),
        (5, "twice\ntwice", "twice", 2, [1]),
        (None, "last\nonly here", "only here", 2, [0]),
        (9, "last\nÉ\né\n", "last\nÉ\né\n", 4, []),
    ]
    docs = add_conflicting_columns(documents(spark, (row[:2] for row in cases)))
    expected = [
        (doc_id, text, *CONFLICTING_COLUMNS, *rest) for doc_id, _, text, *rest in cases
    ]
    assert_same_rows(dedup_lines(docs), expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).isEmpty()
