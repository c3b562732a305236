"""PageRank by power iteration, with optional checkpointing to resume an earlier run.

A sink (dangling node) has no out-edges and distributes its score among all *other* nodes. This
needs one scalar, the total score of all sinks, rather than an edge from each sink to every node.
"""

import logging
import math
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.plans.sizing import get_shuffle_partitions
from quillwort.plans.skew import lookup_join, materialize_lookup
from quillwort.plans.workspace import (
    cached,
    materialize_and_measure,
    make_unique_path,
    make_unique_name,
)
from quillwort.sources.filesystem import CommitLog

log = logging.getLogger(__name__)

# Edges of a high-degree node are hashed into shards of about this size, spread across partitions.
EDGES_PER_SHARD = 10_000
MIN_TASK_EDGES = 50_000

_STATE_SCHEMA = "id bigint, degree bigint, score double"


@dataclass(frozen=True)
class PageRankResult:
    """The final ``scores (id, score)`` and the L1 change in scores at each iteration."""

    scores: DataFrame
    changes: list[float]
    converged: bool


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    max_iterations: int | None = None,
    state_folder: str | None = None,
) -> PageRankResult:
    """Compute PageRank, iterating from uniform scores until the L1 change is below ``tolerance``.

    ``nodes`` must be distinct and include both endpoints of every edge. Duplicate edges and
    self-loops are counted. Each input is read once. If ``state_folder`` is set, each iteration is
    checkpointed there, and a later call for the same graph resumes from the latest checkpoint.

    Only ``max_iterations`` stops a run before convergence. If it is unset and floating-point
    rounding prevents the scores from reaching the tolerance, ``ArithmeticError`` is raised.
    """
    limit = (
        _iterations_needed(damping, tolerance)
        if max_iterations is None
        else max_iterations
    )
    spark = nodes.sparkSession
    edge_counts, degrees, graph_stats = _prepare_graph(nodes, edges)
    n_nodes = graph_stats["nodes"]
    state = degrees.withColumn("score", F.lit(1 / max(n_nodes, 1)))
    if n_nodes <= 1:
        return PageRankResult(state.select("id", "score"), [0.0] * n_nodes, True)

    run_key = {**graph_stats, "damping": damping}
    commit_log = CommitLog(spark, state_folder) if state_folder else None
    sink_score = graph_stats["sinks"] / n_nodes
    changes = []
    if commit_log and (checkpoint := commit_log.latest(run_key)):
        state = spark.read.schema(_STATE_SCHEMA).parquet(
            f"{state_folder}/{checkpoint['scores']}"
        )
        sink_score = checkpoint["sink_score"]
        changes = checkpoint["changes"]

    metric_exprs = {
        "change": F.expr("sum(abs(score - previous))"),
        "sink_score": F.expr("sum(if(degree = 0, score, 0))"),
    }
    with cached(
        _build_adjacency(edge_counts, degrees, graph_stats["links"])
    ) as adjacency:
        while len(changes) < limit and not (changes and changes[-1] < tolerance):
            name = make_unique_name(f"scores-{len(changes) + 1}")
            next_state = _run_iteration(state, adjacency, n_nodes, sink_score, damping)
            path = f"{state_folder}/{name}" if commit_log else None
            state, metrics = materialize_and_measure(next_state, path, **metric_exprs)
            sink_score, changes = metrics["sink_score"], [*changes, metrics["change"]]
            log.info("PageRank iteration %d: change %.6f", len(changes), changes[-1])
            if commit_log:
                record = {
                    "run": run_key,
                    "scores": name,
                    "sink_score": sink_score,
                    "changes": changes,
                }
                commit_log.commit(len(changes), record)
    converged = bool(changes) and changes[-1] < tolerance
    if not converged and max_iterations is None:
        raise ArithmeticError(
            f"rounding holds the change at {changes[-1]}, above {tolerance}"
        )
    return PageRankResult(state.select("id", "score"), changes, converged)


def _iterations_needed(damping: float, tolerance: float) -> int:
    """Return an upper bound on the number of iterations needed to converge.

    The first L1 change is at most 2, and each later one at most ``damping`` times the previous.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError("convergence needs 0 <= damping < 1 and a tolerance above 0")
    return 2 + (math.ceil(math.log(min(tolerance, 2) / 2, damping)) if damping else 0)


def _prepare_graph(
    nodes: DataFrame, edges: DataFrame
) -> tuple[DataFrame, DataFrame, dict[str, Any]]:
    """Return distinct edges with counts, node out-degrees, and stats that fingerprint the graph."""
    edge_counts, edge_stats = materialize_and_measure(
        edges.groupBy(F.expr("bigint(src) AS id"), "dst").count(),
        make_unique_path(nodes.sparkSession, "links"),
        links=F.count("*"),
        checksum=F.expr("bit_xor(xxhash64(id, dst, count))"),
    )
    out_counts = nodes.selectExpr("bigint(id) AS id", "0 AS count").union(
        edge_counts.drop("dst")
    )
    degrees, node_stats = materialize_and_measure(
        out_counts.groupBy("id").agg(F.sum("count").alias("degree")),
        make_unique_path(nodes.sparkSession, "degrees"),
        nodes=F.count("*"),
        sinks=F.expr("count_if(degree = 0)"),
    )
    return edge_counts, degrees, {**edge_stats, **node_stats}


def _build_adjacency(
    edge_counts: DataFrame, degrees: DataFrame, n_edges: int
) -> DataFrame:
    """Partition the edges by source and shard up front, so that iterations shuffle only scores."""
    hubs = materialize_lookup(degrees.filter(f"degree > {EDGES_PER_SHARD}"))
    sharded = lookup_join(edge_counts, hubs, "id", "left").selectExpr(
        *edge_counts.columns,
        f"pmod(xxhash64(dst), coalesce({_shard_count_expr()}, 1)) AS shard",
    )
    n_partitions = min(
        get_shuffle_partitions(edge_counts.sparkSession), n_edges // MIN_TASK_EDGES + 1
    )
    return sharded.repartition(n_partitions, "id", "shard").sortWithinPartitions(
        "id", "shard"
    )


def _run_iteration(
    state: DataFrame,
    adjacency: DataFrame,
    n_nodes: int,
    sink_score: float,
    damping: float,
) -> DataFrame:
    sources = state.filter("degree > 0").selectExpr(
        "id",
        "score / degree AS share",
        f"explode(sequence(0L, {_shard_count_expr()} - 1)) AS shard",
    )
    contributions = adjacency.join(sources.hint("merge"), ["id", "shard"]).selectExpr(
        "dst AS id", "0L AS degree", "0D AS previous", "share * count AS received"
    )
    # Union each node's state into the same shuffle to avoid a second join.
    aggregated = (
        contributions.union(state.selectExpr("id", "degree", "score", "0D"))
        .groupBy("id")
        .sum("degree", "previous", "received")
        .toDF("id", "degree", "previous", "received")
    )
    sink_expr = (
        f"greatest({sink_score!r}D - if(degree = 0, previous, 0), 0) / {n_nodes - 1}"
    )
    score_expr = (
        f"{(1 - damping) / n_nodes!r}D + {damping!r}D * (received + {sink_expr})"
    )
    return aggregated.selectExpr("id", "degree", f"{score_expr} AS score", "previous")


def _shard_count_expr() -> str:
    return f"ceil(degree / {EDGES_PER_SHARD})"
