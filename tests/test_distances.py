from collections import defaultdict
from itertools import pairwise
from random import Random

from quillwort.jobs import genes
from quillwort.operators import distances
from quillwort.plans.sizing import create_df_from_rows, create_df_from_columns
from tests.support import assert_same_rows, tuples


def compute_bfs_distances(nodes, edges, seeds):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    queue = sorted(set(seeds) & set(nodes))
    visited = {seed: (seed, 0) for seed in queue}
    for node in queue:
        for neighbour in neighbours[node] - visited.keys():
            visited[neighbour] = visited[node][0], visited[node][1] + 1
            queue.append(neighbour)
    return [(node, *visited.get(node, (None, None))) for node in nodes]


def assert_distances_match_bfs(spark, n_nodes, edges, seeds):
    nodes_df = spark.range(n_nodes)
    edges_df = create_df_from_rows(spark, "src long, dst long", edges)
    result_df = distances.nearest_seeds(
        nodes_df, edges_df, create_df_from_columns(spark, "id long", seeds)
    )
    assert_same_rows(result_df, compute_bfs_distances(range(n_nodes), edges, seeds))


def test_sparse_graph_with_duplicate_edges_self_loops_and_unknown_seeds(spark):
    rng = Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(450)]
    assert_distances_match_bfs(
        spark, 400, [*edges, *edges[:40], (7, 7)], [*range(0, 400, 25), 0, None, 999]
    )


def test_star_graph_breaks_ties_by_lowest_seed(spark, as_if_large):
    assert_distances_match_bfs(spark, 40, [(0, leaf) for leaf in range(1, 39)], [9, 4])


def test_paths_and_cycles_converge_in_few_passes(spark, monkeypatch):
    passes, original_relax = [], distances._relaxed
    monkeypatch.setattr(
        distances, "_relaxed", lambda *args: passes.append(1) or original_relax(*args)
    )
    cycle = pairwise([*range(600, 611), 600])
    assert_distances_match_bfs(
        spark, 612, [*pairwise(range(600)), *cycle], [0, 100, 605]
    )
    assert len(passes) <= 14


def test_seeds_default_to_top_pagerank_genes(spark, awkward):
    nodes_df, edges_df = genes._load_graph(spark, awkward)
    seeds = [row.id for row in genes.gene_pagerank_top(spark, awkward).collect()]
    expected = compute_bfs_distances(
        [node for node, _ in tuples(nodes_df)], tuples(edges_df), seeds
    )
    assert_same_rows(genes.gene_seed_distances(spark, awkward), expected)


def test_handles_empty_seeds_and_empty_graph(spark, awkward, empty):
    unreachable_df = genes.gene_seed_distances(spark, awkward, seeds=[])
    assert tuples(unreachable_df.drop("id").distinct()) == [(None, None)]
    assert genes.gene_seed_distances(spark, empty).isEmpty()
