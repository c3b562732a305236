import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam

from quillwort.jobs import (
    abstracts,
    abstracts_sql,
    points,
    points_sql,
    sequences,
    sequences_sql,
)
from quillwort.operators.neighbours import (
    documents,
    first_radii,
    list_walk,
    outliers,
    pivot_tree,
    projection,
)
from quillwort.operators.neighbours.dense_kernel import nearest_distances
from quillwort.plans.sizing import create_df_from_rows
from tests.support import (
    assert_same_rows,
    get_data_dir,
    query_duckdb,
    get_physical_plan,
    make_source,
    tuples,
)


def compute_pairwise_distances(left, right):
    return np.array([np.linalg.norm(right - row, axis=1) for row in left]).round(6)


def make_sparse_matrix(seed, n_rows, burstiness):
    rng = np.random.default_rng(seed)
    nonzero_mask = rng.random((n_rows, 60)) < rng.random((n_rows, 1)) * 0.5
    return nonzero_mask * rng.random((n_rows, 60)) ** burstiness


def make_sparse_df(spark, matrix):
    rows = [
        (i, f"d{i:03d}", np.flatnonzero(row).tolist(), row[row > 0])
        for i, row in enumerate(matrix)
    ]
    schema = "id long, name string, indices array<int>, weights array<double>"
    return create_df_from_rows(spark, schema, rows)


def brute_force_neighbours(queries, corpus, k, are_peers=False):
    neighbours = []
    for query_id, distances in enumerate(compute_pairwise_distances(queries, corpus)):
        candidate_ids = (
            i for i in range(len(distances)) if not (are_peers and i == query_id)
        )
        nearest_ids = sorted(candidate_ids, key=lambda i: (distances[i], -i))[:k]
        neighbours += [
            (query_id, i, f"d{i:03d}", distances[i], rank)
            for rank, i in enumerate(nearest_ids, 1)
        ]
    return neighbours


@pytest.fixture
def comparisons(spark, monkeypatch):
    """Return two accumulators that track distance computations.

    The first counts the pairs compared to estimate the initial radii. The second collects the
    pairs compared in the posting list scan, each identified by its two squared norms.
    """

    def spy_kth_distances(queries, near, k):
        initial_pair_count.add(queries.num_rows * near.num_rows)
        return original_kth_distances(queries, near, k)

    class InstrumentedWalk(list_walk._Walk):
        def _distances(self, dense, rows, other_rows, positions):
            scanned_pairs.add(
                np.sort(
                    [self._squares[rows], self._squares[other_rows]], axis=0
                ).T.tolist()
            )
            return super()._distances(dense, rows, other_rows, positions)

    original_kth_distances = first_radii.kth_distances
    initial_pair_count = spark.sparkContext.accumulator(0)
    scanned_pairs = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    monkeypatch.setattr(first_radii, "kth_distances", spy_kth_distances)
    monkeypatch.setattr(list_walk, "_Walk", InstrumentedWalk)
    return initial_pair_count, scanned_pairs


def make_points_df(spark, matrix):
    return create_df_from_rows(
        spark, "id long, vec array<double>", list(enumerate(matrix))
    )


@pytest.mark.parametrize(("burstiness", "n_documents"), [(1, 150), (8, 150), (8, 3)])
def test_document_search_matches_brute_force(spark, burstiness, n_documents, any_size):
    queries = make_sparse_matrix(1, 40, burstiness)
    corpus = make_sparse_matrix(2, n_documents, burstiness)
    corpus[::3], queries[0], queries[1] = corpus[0], 0, corpus[0]
    input_dfs = make_sparse_df(spark, queries), make_sparse_df(spark, corpus)
    neighbours_df = documents.nearest_documents(*input_dfs, k=4)
    assert_same_rows(neighbours_df, brute_force_neighbours(queries, corpus, 4))


@pytest.mark.parametrize(
    ("burstiness", "n_documents"), [(1, 90), (8, 150), (8, 3), (8, 1)]
)
def test_all_nearest_neighbours_matches_brute_force(
    spark, burstiness, n_documents, any_size
):
    corpus = make_sparse_matrix(2, n_documents, burstiness).round(2)
    corpus[::3], corpus[5::20] = corpus[0], 0
    neighbours_df = documents.all_nearest_neighbours(make_sparse_df(spark, corpus), k=4)
    assert_same_rows(
        neighbours_df, brute_force_neighbours(corpus, corpus, 4, are_peers=True)
    )


def test_skip_self_excludes_self_matches_for_corpus_subset(spark):
    corpus = make_sparse_matrix(4, 30, 3)
    corpus_df = make_sparse_df(spark, corpus)
    neighbours_df = documents.nearest_documents(
        corpus_df.filter("id < 9"), corpus_df, k=4, skip_self=True
    )
    assert_same_rows(
        neighbours_df, brute_force_neighbours(corpus[:9], corpus, 4, are_peers=True)
    )


def test_list_scan_compares_each_pair_at_most_once(spark, comparisons, any_size):
    corpus = np.unique(make_sparse_matrix(3, 150, 3), axis=0)
    assert documents.all_nearest_neighbours(
        make_sparse_df(spark, corpus), k=4
    ).count() == 4 * len(corpus)
    pairs = comparisons[1].value
    assert len(np.unique(pairs, axis=0)) == len(pairs) >= 2 * len(corpus)


def test_search_radius_shrinks_during_list_scan(spark, comparisons, monkeypatch):
    monkeypatch.setattr(first_radii, "kth_distances", lambda *_: np.inf)
    monkeypatch.setattr(documents, "MAX_BROADCAST_LOAD", 0)
    # All documents share low-weight term 0, and each has a unique term of increasing weight.
    corpus = np.column_stack([np.full(400, 0.1), np.diag(np.arange(1, 401) / 100)])
    queries = np.eye(1, 401)
    input_dfs = make_sparse_df(spark, queries), make_sparse_df(spark, corpus)
    neighbours_df = documents.nearest_documents(*input_dfs, k=4)
    assert_same_rows(neighbours_df, brute_force_neighbours(queries, corpus, 4))
    assert len(comparisons[1].value) == list_walk.FIRST_STRETCH


def test_fraction_of_pairs_compared_decreases_with_corpus_size(spark, comparisons):
    (initial_pair_count, scanned_pairs), fractions = comparisons, []
    for scale in ("sf0.01", "sf0.1"):
        initial_pair_count.value, scanned_pairs.value = 0, []
        outcomes = tuples(
            abstracts.abstract_knn_leave_one_out(spark, get_data_dir(scale))
        )
        n_documents = sum(n_docs for *_, n_docs in outcomes)
        assert initial_pair_count.value <= n_documents * (
            first_radii.BLOCK_DOCUMENTS + 11
        )
        fractions.append(
            (initial_pair_count.value + len(scanned_pairs.value)) / n_documents**2
        )
    assert 0 < fractions[1] < min(0.06, fractions[0] / 2)


@pytest.mark.filterwarnings("error:only")
def test_failed_audit_retries_with_longer_champion_lists(spark, monkeypatch):
    monkeypatch.delattr(documents, "nearest_documents")
    queries, corpus = np.split(np.random.default_rng(3).random((330, 12)), [30])
    input_dfs = make_sparse_df(spark, queries), make_sparse_df(spark, corpus)
    neighbours_df = documents.approximate_nearest_documents(*input_dfs, k=1)
    assert_same_rows(neighbours_df, brute_force_neighbours(queries, corpus, 1))
    monkeypatch.undo()
    monkeypatch.setattr(documents, "CHAMPIONS_PER_NEIGHBOUR", [1])
    with pytest.warns(UserWarning, match="audited neighbours"):
        neighbours_df = documents.approximate_nearest_documents(*input_dfs, k=1)
    assert_same_rows(neighbours_df, brute_force_neighbours(queries, corpus, 1))


def test_approximate_neighbours_are_within_tolerance_without_fallback(
    spark, monkeypatch
):
    monkeypatch.delattr(documents, "nearest_documents")
    source = get_data_dir("sf0.1")
    approx_rows = tuples(abstracts.abstract_knn_search_approx(spark, source))
    exact_rows = tuples(query_duckdb(source, abstracts_sql.ABSTRACT_KNN_SEARCH))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    assert len({(query_id, line_id) for query_id, _, line_id, _ in approx_rows}) == len(
        approx_rows
    )
    approx_distances, exact_distances = (
        np.array([row[3] for row in rows]) for rows in (approx_rows, exact_rows)
    )
    assert (approx_distances >= exact_distances).all() and (
        approx_distances <= 1.02 * exact_distances
    ).mean() > 0.95


def test_knn_classify_accepts_custom_texts_and_k(spark, awkward):
    texts_df = create_df_from_rows(
        spark, "query_id int, text string", [(1, "Ba ba, ce and doc"), (2, None)]
    )
    predictions_df = abstracts.abstract_knn_classify(
        spark, awkward, k=2, texts=texts_df
    )
    assert_same_rows(predictions_df, [(1, "Cat2", 2), (2, "Bare", 1)])


@pytest.mark.parametrize("n_points", [3, 4, 200])
def test_outliers_with_tied_distances_match_brute_force(spark, n_points, any_size):
    matrix = np.random.default_rng(4).integers(0, 7, (n_points, 3)).astype(float)
    scores = np.sort(compute_pairwise_distances(matrix, matrix))[:, 3:4].ravel()
    search = outliers.OutlierSearch(make_points_df(spark, matrix), k=3)
    assert_same_rows(search.scores(), enumerate(scores))
    top_outliers = sorted(
        enumerate(scores), key=lambda point: point[::-1], reverse=True
    )[:5]
    assert_same_rows(
        search.top(5), [(rank, *point) for rank, point in enumerate(top_outliers, 1)]
    )


def test_distances_stay_exact_far_from_the_origin():
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(90, 20)) + np.repeat([0, 1e9, -1e12], 30)[:, None]
    expected = np.sort(compute_pairwise_distances(matrix, matrix))[:, :5]
    assert np.array_equal(nearest_distances(matrix, matrix, 5).round(6), expected)


def test_outlier_estimates_are_tight_upper_bounds(spark, awkward, monkeypatch):
    monkeypatch.setattr(pivot_tree, "POINTS_PER_CELL", 100)
    for source in (get_data_dir("sf0.1"), awkward):
        estimates = np.array(tuples(points.point_outlier_scores_approx(spark, source)))
        exact = np.array(tuples(query_duckdb(source, points_sql.POINT_OUTLIER_SCORES)))
        assert (
            np.array_equal(estimates[:, 0], exact[:, 0]) and (estimates >= exact).all()
        )
        assert (estimates[:, 1] <= 1.1 * exact[:, 1]).mean() > 0.97
        top_indices = np.argsort(exact[:, 1], kind="stable")[-5:]
        assert np.array_equal(estimates[top_indices], exact[top_indices])


def test_failed_audit_retries_outlier_search_with_larger_cell_budget(
    spark, monkeypatch
):
    monkeypatch.setattr(pivot_tree, "POINTS_PER_CELL", 8)
    monkeypatch.setattr(outliers, "CELL_BUDGETS", [1, 2, 50])
    matrix = np.random.default_rng(6).normal(size=(400, 4))
    estimates = tuples(
        outliers.OutlierSearch(make_points_df(spark, matrix), k=5).estimates(1)
    )
    ratios = (
        np.array(estimates)[:, 1]
        / np.sort(compute_pairwise_distances(matrix, matrix))[:, 5]
    )
    assert 1 <= ratios.min() and ratios.max() <= 1.1 + 1e-5


def test_approximation_ratio_holds_when_all_budgets_fail_audit(spark, monkeypatch):
    monkeypatch.setattr(pivot_tree, "POINTS_PER_CELL", 8)
    monkeypatch.setattr(outliers, "CELL_BUDGETS", [1])
    matrix = np.random.default_rng(6).normal(size=(400, 4))
    with pytest.warns(UserWarning, match="audited estimates"):
        estimates = tuples(
            outliers.OutlierSearch(make_points_df(spark, matrix), k=5).estimates(1)
        )
    ratios = (
        np.array(estimates)[:, 1]
        / np.sort(compute_pairwise_distances(matrix, matrix))[:, 5]
    )
    assert 1 <= ratios.min() and ratios.max() <= 1.1 + 1e-5


def test_routing_replicates_probes_once_per_cell_group_and_prunes_distant_cells(
    spark, monkeypatch
):
    monkeypatch.setattr(pivot_tree, "POINTS_PER_CELL", 30)
    matrix = (
        np.random.default_rng(7).normal(size=(1920, 20))
        + np.repeat([0, 50, 99], 640)[:, None]
    )
    tree = pivot_tree.PivotTree(make_points_df(spark, matrix), len(matrix), 11)
    probes_df = tree.route(tree.members, 1, None)
    replication_factor, cells_per_point = probes_df.selectExpr(
        "count(*) / 1920", "sum(size(homes)) / 1920"
    ).first()
    assert replication_factor < 3 and 5 * replication_factor < cells_per_point < 64 / 2


@pytest.mark.parametrize(("scale", "share"), [("sf0.01", 0.3), ("sf0.1", 0.15)])
def test_sketches_prune_most_cells_before_shuffling_full_vectors(
    spark, monkeypatch, scale, share
):
    def spy_apply_in_tiles(probes_df, *args):
        probe_counts.append(
            probes_df.selectExpr("count(*)", "sum(size(homes))").first()
        )
        return original_apply_in_tiles(probes_df, *args)

    probe_counts = []
    original_apply_in_tiles = outliers.apply_in_tiles
    source = get_data_dir(scale)
    monkeypatch.setattr(pivot_tree, "POINTS_PER_CELL", 5)
    monkeypatch.setattr(pivot_tree, "CELLS_PER_PACK", 4)
    monkeypatch.setattr(outliers, "MIN_SCREENED_PACKS", 0)
    for module in (projection, outliers):
        monkeypatch.setattr(module, "apply_in_tiles", spy_apply_in_tiles)
    exact = query_duckdb(source, points_sql.POINT_OUTLIER_SCORES)
    assert_same_rows(points.point_outlier_scores(spark, source), exact)
    assert all(
        n_full <= share * n_sketched for n_sketched, n_full in zip(*probe_counts)
    )


def test_sketches_preserve_neighbours_far_from_the_origin(spark, as_if_large):
    rng = np.random.default_rng(8)
    matrix = rng.normal(size=(90, 40)) + np.repeat([0, 1e5, -1e9], 30)[:, None]
    matrix[:2] = [[1e60], [1.0]]
    scores_df = outliers.OutlierSearch(make_points_df(spark, matrix), k=3).scores()
    assert_same_rows(
        scores_df, enumerate(np.sort(compute_pairwise_distances(matrix, matrix))[:, 3])
    )


def test_searches_reuse_saved_vectors_without_refitting(
    spark, awkward, tmp_path, monkeypatch
):
    vectors = tuples(abstracts.abstract_tfidf(spark, awkward, output=str(tmp_path)))
    doc_id = vectors[0][1]
    single_doc_df = abstracts.abstract_tfidf(spark, awkward, doc_id=doc_id)
    assert_same_rows(single_doc_df, [row for row in vectors if row[1] == doc_id])
    jobs = (abstracts.abstract_knn_search, abstracts.abstract_knn_leave_one_out)
    expected = [job(spark, awkward).toArrow() for job in jobs]
    monkeypatch.delattr(abstracts.TfidfModel, "fit")
    for job, rows in zip(jobs, expected):
        assert_same_rows(job(spark, awkward, model=str(tmp_path)), rows)


def test_approximate_searches_handle_empty_input(spark, empty):
    assert abstracts.abstract_knn_search_approx(spark, empty).count() == 0
    assert points.point_outlier_scores_approx(spark, empty).count() == 0


def test_broadcast_reference_panel_matches_edge_case_samples_without_shuffle(
    spark, awkward
):
    nearest_df = sequences.sequence_nearest_reference(spark, awkward)
    assert_same_rows(
        nearest_df, query_duckdb(awkward, sequences_sql.SEQUENCE_NEAREST_REFERENCE)
    )
    assert "Exchange" not in get_physical_plan(nearest_df)


@pytest.mark.parametrize(
    ("bacteria", "clean", "verdict"),
    [
        (["ACGA"], ["AAAA", "AAAA"], "Bacteria"),
        (["ACGA"], ["ACGC", "TCGTN"], "Clean"),
        (["ACGA"], ["ACGC"], "Not Sure"),
        (["ACG", "ACGN"], ["acgt"], "Bacteria"),
        ([], ["ACG"], "Clean"),
        ([], [], "Not Sure"),
    ],
)
def test_sequence_verdict_counts(spark, bacteria, clean, verdict):
    files = {"samples.fa": ["ACGT"], "bacteria.fa": bacteria, "clean.fa": clean}
    rows = [(name, f">lab|id<{bases}") for name in files for bases in files[name]]
    counts_df = sequences.sequence_verdict_counts(
        spark, make_source(spark, "sequence_lines", rows)
    )
    assert tuples(counts_df) == [(verdict, 1)]
