"""Multi-source shortest paths: the hop count from each node to its nearest seed.

Each iteration relaxes only the edges leaving the frontier, the nodes whose best result just
improved. Plain breadth-first search would need one iteration per edge of a chain. Here each
iteration also applies path doubling to add shortcuts along chains of degree-2 nodes, so a chain
takes a logarithmic number of iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.operators.graph import induced_edges, out_degrees
from quillwort.plans.scratch import ScratchSpace
from quillwort.plans.skew import lookup_join


def nearest_seeds(nodes: DataFrame, edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return ``id``, ``seed_id`` and ``hops`` for each node, treating edges as undirected.

    Ties go to the lower seed ID. ``seed_id`` and ``hops`` are null if no seed is reachable. Seeds
    ``(id)`` missing from ``nodes`` are ignored. ``nodes`` must be distinct and include both
    endpoints of every edge.
    """
    with ScratchSpace(nodes.sparkSession) as scratch:
        both_directions = (
            "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
        )
        symmetric_edges = (
            edges.filter("src != dst").selectExpr(both_directions).distinct()
        )
        symmetric_edges, n_edges = scratch.store_and_count(symmetric_edges)
        chain_nodes = scratch.store(
            out_degrees(symmetric_edges).filter("out_degree = 2").select("id")
        )
        paths = induced_edges(symmetric_edges, chain_nodes).selectExpr(
            "*", "dst AS second", "src AS last_but_one"
        )
        paths, n_paths = scratch.store_and_count(paths)
        routes, path_length = (
            symmetric_edges.selectExpr("src", "dst", "1L AS length"),
            1,
        )

        valid_seeds = nodes.join(seeds.select("id"), "id", "left_semi")
        best, n_improved = scratch.store_and_count(
            valid_seeds.selectExpr("id", "0L hops", "id seed_id")
        )
        improved = best
        while n_improved:
            # Paths on a cycle could double forever, but no shortest path exceeds the edge count.
            if n_paths and path_length < n_edges:
                (paths, n_paths), path_length = (
                    scratch.store_and_count(_double_paths(paths)),
                    2 * path_length,
                )
                routes = routes.union(paths.selectExpr("src", "dst", f"{path_length}L"))
            # Store the frontier separately so its size is known; a small one avoids shuffling routes.
            frontier, previous_best = scratch.store(improved), best
            best, metrics = scratch.store_and_measure(
                _relaxed(best, frontier, routes), n=F.count_if("is_new")
            )
            improved, n_improved = best.filter("is_new"), metrics["n"]
            scratch.release(frontier, previous_best)
        result = nodes.select("id").join(best, "id", "left")
        return scratch.keep(result.selectExpr("id", "seed_id", "int(hops) AS hops"))


def _double_paths(paths: DataFrame) -> DataFrame:
    """Extend each path with the one that starts at its endpoint, without backtracking."""
    join_condition = F.expr("a.dst = b.src AND a.last_but_one != b.second")
    joined = paths.alias("a").join(paths.alias("b"), join_condition)
    return joined.select("a.src", "b.dst", "a.second", "b.last_but_one")


def _relaxed(best: DataFrame, frontier: DataFrame, routes: DataFrame) -> DataFrame:
    """Return each reached node's best hop count and seed, with ``is_new`` set if they improved."""
    outgoing = lookup_join(
        routes, frontier.selectExpr("id AS src", "hops", "seed_id"), "src"
    )
    candidates = outgoing.selectExpr(
        "dst AS id", "hops + length AS hops", "seed_id", "true AS is_new"
    )
    by_node = candidates.union(
        best.selectExpr("id", "hops", "seed_id", "false")
    ).groupBy("id")
    return by_node.agg(F.expr("min(struct(hops, seed_id, is_new)) AS best")).select(
        "id", "best.*"
    )
