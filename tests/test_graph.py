from itertools import pairwise
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pytest

from quillwort.jobs.genes import gene_pagerank_resume
from quillwort.operators import components
from quillwort.operators.pagerank import pagerank
from quillwort.plans.sizing import create_df_from_rows
from quillwort.plans.workspace import default_settings, get_shared_dir
from tests.support import assert_same_rows, get_data_dir, tuples


def make_graph(spark, n_nodes, edges):
    return spark.range(n_nodes), create_df_from_rows(spark, "src long, dst long", edges)


def test_connected_components_match_union_find(spark):
    rng = Random(1)
    edges = [(rng.randrange(3000), rng.randrange(3000)) for _ in range(1700)]
    members = {node: {node} for node in range(3000)}
    for a, b in edges:
        merged = members[a] | members[b]
        members.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component), len(component)) for node, component in members.items()
    ]
    assert_same_rows(
        components.connected_components(*make_graph(spark, 3000, edges)), expected
    )


@pytest.mark.parametrize("batch_links", [1, 40])
def test_long_path_contracts_in_few_passes(spark, monkeypatch, batch_links):
    passes = []
    original_contract = components._contract
    monkeypatch.setattr(
        components,
        "_contract",
        lambda *args: passes.append(1) or original_contract(*args),
    )
    small_batch_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_links)
    }
    with default_settings(spark, small_batch_conf):
        components_df = components.connected_components(
            *make_graph(spark, 500, list(pairwise(range(500))))
        )
    assert_same_rows(components_df, [(node, 0, 500) for node in range(500)])
    assert len(passes) <= 14


def test_connected_components_cleans_up_intermediate_files(spark):
    shared_dir = Path(urlparse(get_shared_dir(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    components_df = components.connected_components(
        *make_graph(spark, 9, list(pairwise(range(9))))
    )
    assert len(set(shared_dir.iterdir()) - existing_paths) == 1
    assert components_df.count() == 9


@pytest.mark.parametrize(
    "edges",
    [[], [(0, 1), (1, 2), (2, 3), (3, 0)], [(0, 1), (0, 1), (0, 2), (1, 1), (2, 3)]],
    ids=["only sinks", "no sink", "repeats and a loop"],
)
def test_pagerank_matches_dense_power_iteration(spark, edges):
    adjacency = np.zeros((4, 4))
    for edge in edges:
        adjacency[edge] += 1
    adjacency = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1 - np.eye(4))
    scores, changes = np.full(4, 0.25), []
    while not changes or changes[-1] >= 0.05:
        previous = scores
        scores = 0.3 / 4 + 0.7 * (scores / adjacency.sum(axis=1)) @ adjacency
        changes.append(abs(scores - previous).sum())
    ranking = pagerank(*make_graph(spark, 4, edges), damping=0.7, tolerance=0.05)
    assert_same_rows(ranking.scores, enumerate(scores))
    assert ranking.changes == pytest.approx(changes)


def test_pagerank_of_single_node_is_one(spark):
    ranking = pagerank(*make_graph(spark, 1, []))
    assert (tuples(ranking.scores), ranking.changes) == ([(0, 1.0)], [0.0])


def test_pagerank_reports_non_convergence(spark, monkeypatch):
    slow_converging_graph = make_graph(spark, 3, [(0, 1), (1, 0), (2, 0)])
    assert not pagerank(*slow_converging_graph, max_iterations=1).converged
    with pytest.raises(ValueError, match="damping"):
        pagerank(*slow_converging_graph, damping=1.0)
    monkeypatch.setattr(
        "quillwort.operators.pagerank._iterations_needed", lambda *settings: 1
    )
    with pytest.raises(ArithmeticError):
        pagerank(*slow_converging_graph)


def test_pagerank_resumes_from_checkpoint(spark, tmp_path, awkward):
    source = get_data_dir("sf0.001")
    output = str(tmp_path)
    uninterrupted = gene_pagerank_resume(spark, source).toArrow()
    assert (
        gene_pagerank_resume(spark, source, output=output, max_iterations=2).count()
        == 2
    )
    assert not (tmp_path / "final").exists()
    (tmp_path / "scores-3-left-by-a-crash").mkdir()
    assert_same_rows(gene_pagerank_resume(spark, source, output=output), uninterrupted)
    assert len(list(tmp_path.glob("scores-*/_SUCCESS"))) == uninterrupted.num_rows
    assert len(list(tmp_path.glob("final/table-*/_SUCCESS"))) == 1
    with pytest.raises(ValueError, match="was written for"):
        gene_pagerank_resume(spark, awkward, output=output)
