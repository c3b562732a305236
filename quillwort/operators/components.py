"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

In each iteration, every node merges into the node with the smallest hash among itself and its
neighbours. On any graph, an iteration is expected to remove at least a quarter of the nodes, so
even long chains take logarithmically many iterations. Parallel edges are deduplicated, fully
contracted components drop out, and the loop ends when no edges remain.

Before the shuffle, the minimum hash is propagated along all edges of a batch, like a partial
aggregate. Co-located edges then contract at once, and memory stays bounded by the batch size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.plans.scratch import ScratchSpace
from quillwort.plans.skew import lookup_join


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``id``, ``component`` (the component's minimum id) and ``n_members``.

    Edges are treated as undirected. ``nodes`` must be distinct and include every edge endpoint.
    """
    with ScratchSpace(nodes.sparkSession) as scratch:
        joined_df = nodes.select("id").join(
            component_leaders(edges, scratch), "id", "left"
        )
        roots_df = scratch.keep(
            joined_df.withColumn("leader", F.coalesce("leader", "id"))
        )
    components_df = roots_df.groupBy("leader").agg(
        F.min("id").alias("component"), F.count("*").alias("n_members")
    )
    return lookup_join(roots_df, components_df, "leader").select(
        "id", "component", "n_members"
    )


def component_leaders(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map the ``id`` of each non-isolated node to ``leader``, its component's representative."""
    endpoints_df = edges.selectExpr("bigint(src) AS a", "bigint(dst) AS b")
    links = scratch.store(endpoints_df.filter("a != b"))
    mappings = []
    while True:
        mappings.append(scratch.store(_choose_leaders(links, seed=len(mappings))))
        contracted_df, n_links = scratch.store_and_count(_contract(links, mappings[-1]))
        scratch.release(links)
        links = contracted_df
        if not n_links:
            break

    roots_df = mappings.pop()
    for mapping_df in reversed(mappings):
        resolved_df = scratch.store(
            replace_with_leaders(mapping_df, "leader", roots_df).select("id", "leader")
        )
        scratch.release(mapping_df, roots_df)
        roots_df = resolved_df
    return roots_df


def replace_with_leaders(
    rows: DataFrame, node_col: str, leaders: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Replace each node id in ``node_col`` with its leader, leaving unmatched ids unchanged."""
    lookup_df = leaders.selectExpr(f"id AS {node_col}", "leader AS _next")
    joined_df = lookup_join(rows, lookup_df, node_col, "left", like)
    return joined_df.withColumn(node_col, F.coalesce("_next", node_col)).drop("_next")


def union_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find with pointer jumping until each pair of roots in ``a`` and ``b`` is merged."""
    while len(a):
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root, root[root]):
            root = root[root]
        is_unmerged = root[a] != root[b]
        a, b = root[a[is_unmerged]], root[b[is_unmerged]]
    return root


def _choose_leaders(links: DataFrame, seed: int) -> DataFrame:
    # xxhash64 is a bijection on a single long, so distinct nodes never collide.
    hashed_df = links.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) x", f"xxhash64(b, {seed}) y"
    )
    candidates_df = hashed_df.mapInArrow(
        _find_batch_leaders, "id long, leader long, draw long"
    )
    return candidates_df.groupBy("id").agg(F.min_by("leader", "draw").alias("leader"))


def _find_batch_leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node in a batch to the minimum-hash node reachable through that batch's edges."""
    for batch in batches:
        endpoints, hashes = (
            np.concatenate([batch[name] for name in pair]) for pair in ("ab", "xy")
        )
        unique_hashes, first_indices, ranks = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        root = union_roots(np.arange(len(unique_hashes)), *np.split(ranks, 2))
        yield pa.record_batch(
            {"id": nodes, "leader": nodes[root], "draw": unique_hashes[root]}
        )


def _contract(links: DataFrame, leaders: DataFrame) -> DataFrame:
    relabeled_df = replace_with_leaders(
        replace_with_leaders(links, "a", leaders), "b", leaders, like=links
    ).filter("a != b")
    return relabeled_df.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()
