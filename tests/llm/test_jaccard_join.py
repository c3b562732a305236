from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from quillwort.llm import gram_trie, jaccard_join
from quillwort.llm.gram_trie import NgramTries
from quillwort.llm.jaccard_join import jaccard_components, jaccard_pairs
from tests.llm.support import (
    documents,
    apply_random_edits,
    is_similar,
    make_random_text,
    add_conflicting_columns,
)
from tests.llm.test_near_duplicates import make_shingles
from tests.support import assert_same_rows

TEN_SHINGLE_TEXT = "a b c d e f g h i j k l"
# Includes pairs with Jaccard similarity 9/10 (exactly at the threshold) and 8/9 (just below it).
THRESHOLD_TEXTS = [
    TEN_SHINGLE_TEXT,
    TEN_SHINGLE_TEXT[:-2],
    TEN_SHINGLE_TEXT[:-4],
    "One two",
    "oNE\ttwo\n",
    "É",
    "é",
    "x\xa0y",
    "x y",
]
EDGE_CASE_ROWS = [
    (-1, None),
    (-2, None),
    (-3, ""),
    (-4, " \n"),
    (None, "One two"),
    (None, "lone"),
    (0, "new"),
]


def corpus():
    random = Random(1)
    base = make_random_text(random, 150)
    passage = make_random_text(random, 90)
    long_text = make_random_text(random, 60_000)
    edit_chain = [make_random_text(random, 120)]
    for _ in range(20):
        edit_chain.append(apply_random_edits(random, edit_chain[-1], 2))
    borderline_texts = [
        apply_random_edits(random, base, random.randrange(1, 6)) for _ in range(110)
    ]
    shared_passage_texts = [
        f"{make_random_text(random, random.randrange(12))} {passage}" for _ in range(30)
    ]
    texts = [
        *borderline_texts,
        *edit_chain,
        *shared_passage_texts,
        *THRESHOLD_TEXTS,
        *[edit_chain[0]] * 70,
    ]
    texts += [long_text, apply_random_edits(random, long_text, 900)]
    random.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (1, texts[1])]


def get_min_id(rows, indices):
    return min((rows[i][0] for i in indices if rows[i][0] is not None), default=None)


def brute_force_components(rows, shingle_size, threshold_percent):
    sets = [make_shingles(text, shingle_size) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if is_similar(sets[a], sets[b], threshold_percent):
            merged = components[a] | components[b]
            for member in merged:
                components[member] = merged
    return [
        (row[0], len(shingles), get_min_id(rows, c))
        for row, shingles, c in zip(rows, sets, components)
    ]


def build_tries(sets, trie_ids):
    sizes = np.array([len(shingles) for shingles in sets])
    row_ids = np.arange(len(sets))
    keys = np.array([key for shingles in sets for key in sorted(shingles)], np.uint64)
    return NgramTries(np.array(trie_ids), row_ids, sizes, keys, row_ids)


def test_components_match_brute_force(spark, tiny_limits):
    rows = corpus()
    components_df = jaccard_components(
        add_conflicting_columns(documents(spark, rows)), 3, 0.9
    )
    assert_same_rows(components_df, brute_force_components(rows, 3, 90))


def test_pairs_and_membership_match_brute_force(spark, as_if_large):
    rows, indices_by_set = corpus(), {}
    sets = [frozenset(make_shingles(text, 3)) for _, text in rows]
    for i, shingles in enumerate(sets):
        indices_by_set.setdefault(shingles, []).append(i)
    min_id_by_set = {
        shingles: get_min_id(rows, indices)
        for shingles, indices in indices_by_set.items()
        if shingles
    }
    expected = [
        (*sorted([min_id_by_set[a], min_id_by_set[b]]), len(a & b), len(a | b))
        for a, b in combinations(min_id_by_set, 2)
        if is_similar(a, b, 90)
    ]
    pairs_df, members_df = jaccard_pairs(documents(spark, rows), 3, 0.9)
    assert len(expected) > 100 and (9, 10) in [pair[2:] for pair in expected]
    assert_same_rows(pairs_df, expected)
    assert_same_rows(
        members_df,
        [(n, len(s), min_id_by_set.get(s, n)) for (n, _), s in zip(rows, sets)],
    )


def test_large_near_duplicate_cluster_has_bounded_row_replication(spark, monkeypatch):
    def traverse_and_count(tiles, *args):
        row_counter.add(tiles.num_rows)
        return original_traverse(tiles, *args)

    original_traverse = jaccard_join._traverse
    row_counter = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(jaccard_join, "_traverse", traverse_and_count)
    random = Random(2)
    base = make_random_text(random, 200)
    rows = [(n, apply_random_edits(random, base, 1) + f" {n}") for n in range(4000)]
    components_df = jaccard_components(documents(spark, rows), 3, 0.9)
    assert components_df.filter("component_id = 0").count() == len(rows)
    assert len(rows) <= row_counter.value < 3 * len(rows)


def test_handles_tables_without_shingles(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()
    pairs_df, members_df = jaccard_pairs(documents(spark, [(1, None), (None, "")]))
    assert pairs_df.isEmpty()
    assert_same_rows(members_df, [(1, 0, 1), (None, 0, None)])


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
@pytest.mark.parametrize("universe", [6, 70, 400])
def test_traversal_matches_brute_force_within_each_trie(monkeypatch, percent, universe):
    monkeypatch.setattr(gram_trie, "MAX_FRONTIER", 100)
    random = Random(universe)
    densities = random.choices([0.2, 0.9, 0.97, 1], k=90)
    sets = [
        {0, *(n for n in range(universe) if random.random() < density)}
        for density in densities
    ]
    sets += [{10**6}, {10**6 + 1, 0}]
    trie_ids = [random.randrange(3) for _ in sets]
    matches = build_tries(sets, trie_ids).matches(
        np.arange(len(sets)), Fraction(percent, 100)
    )
    assert sorted(pair for batch in matches for pair in zip(*batch)) == [
        (a, b, len(sets[a] & sets[b]))
        for a in range(len(sets))
        for b in range(a)
        if trie_ids[a] == trie_ids[b] and is_similar(sets[a], sets[b], percent)
    ]


def test_traversal_visits_shared_prefix_once_and_prunes_dissimilar_subtrees():
    def count_matches_and_visits(sets):
        tries = build_tries(sets, [0] * len(sets))
        batches = list(tries.matches(np.array([len(sets) - 1]), Fraction(9, 10)))
        return sum(len(probe) for probe, *_ in batches), tries.n_visits

    shared_prefix = set(range(10_000, 16_400))
    similar_sets = [shared_prefix | {n} for n in range(50)]
    assert count_matches_and_visits(similar_sets) == (
        49,
        len(shared_prefix) // 64 + len(similar_sets),
    )
    n_matches, n_visits = count_matches_and_visits(
        [*similar_sets, set(range(20_000, 26_400))]
    )
    assert n_matches == 0 and n_visits <= 2
