from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from quillwort.llm import near_duplicates
from quillwort.llm.minhash_sketches import MinHashScheme
from quillwort.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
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


def make_shingles(text, width):
    tokens = tokenize_lowercase(text)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_near_duplicates(rows, width):
    shingle_sets = [make_shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if is_similar(shingle_sets[a], shingle_sets[b]):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_doc_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        yield doc_id, len(shingles), min_doc_id, min_doc_id == doc_id


def test_groups_match_brute_force(spark, tiny_limits):
    random = Random(1)
    base = make_random_text(random, 80)
    chain = [make_random_text(random, 60)]
    long_text = make_random_text(random, 60_000)
    for _ in range(25):
        chain.append(apply_random_edits(random, chain[-1], 3))
    borderline = [
        apply_random_edits(random, base, random.randrange(2, 12)) for _ in range(150)
    ]
    at_threshold = [
        "a b c d e",
        "a b c d e f",
        "a b c d",
        "One",
        "oNE\n",
        "É",
        "é",
        "x\xa0y",
        "x y",
    ]
    texts = [
        *borderline,
        *chain,
        *at_threshold,
        *[chain[0]] * 70,
        long_text,
        apply_random_edits(random, long_text, 900),
    ]
    random.shuffle(texts)
    edge_cases = [
        (-1, None),
        (-2, None),
        (-3, ""),
        (-4, " \n"),
        (None, "One"),
        (None, "lone"),
        (0, "new"),
    ]
    rows = [*enumerate(texts), *edge_cases, (1, texts[1])]
    groups_df = near_duplicate_groups(
        documents(spark, rows), MinHashScheme(shingle_words=2)
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(rows, 2))


def test_keeps_one_row_per_group_with_linear_edge_count(spark, monkeypatch):
    def component_leaders_spy(links, scratch):
        edge_counts.append(links.count())
        return original_component_leaders(links, scratch)

    edge_counts = []
    original_component_leaders = near_duplicates.component_leaders
    monkeypatch.setattr(near_duplicates, "component_leaders", component_leaders_spy)
    base = make_random_text(Random(2), 200)
    expected_rows = [
        (5, f"{base} 5"),
        (1, None),
        (2, ""),
        (3, "twice"),
        (None, "no id"),
    ]
    rows = [*expected_rows, (3, "twice"), *((n, f"{base} {n}") for n in range(6, 3000))]
    deduped_df = drop_near_duplicates(add_conflicting_columns(documents(spark, rows)))
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        deduped_df, [(*row, *CONFLICTING_COLUMNS) for row in expected_rows]
    )
    assert sum(edge_counts) < 2 * len(rows)


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingles_are_deduplicated(width):
    texts = ["", "a", "a b", "a A a A a A a", " ", "a b c d e f g\ta b c d e", ""]
    for batch in (texts, texts[:1]):
        sizes, hashes = MinHashScheme(width).shingle_sets(pa.array(batch))
        assert sizes.tolist() == [len(make_shingles(text, width)) for text in batch]
        assert len(set(hashes)) == len(
            set().union(*(make_shingles(text, width) for text in batch))
        )


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize(("shared", "own"), [(0, 50), (8, 1), (160, 20), (100, 50)])
def test_jaccard_estimates_are_unbiased_and_keep_pairs_at_threshold(bits, shared, own):
    scheme, n_pairs = MinHashScheme(bits=bits), 400
    elements = np.random.default_rng(0).integers(
        1 << 64, size=(n_pairs, shared + 2 * own), dtype=np.uint64
    )
    hashes = np.append(elements[:, own:], elements[:, :-own])
    bands, signatures = scheme.sketch(np.full(2 * n_pairs, shared + own), hashes)
    assert signatures.shape[1] * 8 == bits * scheme.n_hashes
    estimates = scheme.estimate(
        signatures, np.arange(n_pairs), n_pairs + np.arange(n_pairs)
    )
    similarity = shared / (shared + 2 * own)
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    is_candidate = (bands[:n_pairs] == bands[n_pairs:]).any(axis=1) & (
        estimates >= scheme.least_estimate
    )
    assert (is_candidate == (similarity >= 0.8)).all()
