"""Connected components and PageRank for a gene interaction graph parsed from SQL dump files.

Genes are the distinct IDs in the node INSERT statements. Connected components and PageRank only
use edges whose endpoints are both known genes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillwort.operators.components import connected_components
from quillwort.operators.distances import nearest_seeds
from quillwort.operators.graph import induced_edges, out_degrees, sinks
from quillwort.operators.pagerank import pagerank
from quillwort.operators.ranking import top_k
from quillwort.operators.relational import flag_not_in
from quillwort.plans.concurrency import map_concurrently
from quillwort.plans.sizing import create_df_from_rows, create_df_from_columns
from quillwort.plans.workspace import resolve_output_dir, store
from quillwort.sources.catalog import Database
from quillwort.sources.filesystem import CommitLog
from quillwort.sources.formats import parse_edges, parse_nodes
from quillwort.sources.tables import TableSource, read_table

# Round scores before comparing them so floating-point summation order cannot break ties.
SCORE_DECIMALS = 12


def gene_graph_load(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    database: str = "genes",
) -> DataFrame:
    """Load the dump records as-is into typed node and edge tables and return their union."""
    db = Database(spark, database, resolve_output_dir(spark, output, database))

    def load_dump(name: str) -> DataFrame:
        table = db.load_table(name, _parse_dump(spark, source, name))
        return table.read().select(F.lit(name).alias("table_name"), "*")

    nodes, edges = map_concurrently(spark, load_dump, ["nodes", "edges"])
    return nodes.unionByName(edges, allowMissingColumns=True)


def gene_out_degree(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the out-degree of each source ID in the edge dump, including unknown genes."""
    return out_degrees(_edges(spark, source))


def gene_sinks(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the genes with no outgoing edges in the edge dump."""
    return sinks(_read_genes(spark, source), _edges(spark, source))


def gene_absent_from_edges(spark: SparkSession, source: TableSource) -> DataFrame:
    """Flag genes absent from the edge sources and from the targets, with SQL NOT IN semantics."""
    genes = _read_genes(spark, source).select("id")
    edges = _edges(spark, source)
    flagged_df = flag_not_in(genes, "id", edges.select("src"), "not_in_sources")
    return flag_not_in(flagged_df, "id", edges.select("dst"), "not_in_targets")


def gene_components(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each gene's connected component, treating edges as undirected."""
    return connected_components(*_load_graph(spark, source))


def gene_small_components(
    spark: SparkSession,
    source: TableSource,
    *,
    min_members: int = 5,
    max_members: int = 8,
) -> DataFrame:
    """Return genes in components within the size range, numbered by symbol per component."""
    genes, edges = _load_graph(spark, source)
    in_size_range = F.col("n_members").between(min_members, max_members)
    members = connected_components(genes, edges).filter(in_size_range).join(genes, "id")
    component_window = Window.partitionBy("component").orderBy(
        F.asc_nulls_last("symbol"), "id"
    )
    pos = F.row_number().over(component_window).alias("pos")
    return members.select("component", pos, "id", "symbol", "n_members").orderBy(
        "component", "pos"
    )


def gene_pagerank_scores(
    spark: SparkSession,
    source: TableSource,
    *,
    damping: float = 0.85,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return the PageRank score of each gene."""
    return pagerank(*_load_graph(spark, source), damping, tolerance).scores


def gene_pagerank_top(
    spark: SparkSession, source: TableSource, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` genes by PageRank, with their symbols."""
    genes, edges = _load_graph(spark, source)
    top_genes = _top_k_by_pagerank(genes, edges, k)
    return genes.join(F.broadcast(top_genes), "id").select(
        "rank_no", "id", "symbol", "score"
    )


def gene_pagerank_resume(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    max_iterations: int | None = None,
) -> DataFrame:
    """Run PageRank with checkpointing and return the L1 change in scores for each iteration.

    Rerunning with the same ``output`` resumes from the last checkpoint, even if the previous run
    stopped at ``max_iterations``. Scores are written to ``<output>/final`` only on convergence.
    """
    output = resolve_output_dir(spark, output, "pagerank")
    result = pagerank(
        *_load_graph(spark, source), max_iterations=max_iterations, state_folder=output
    )
    if result.converged:
        CommitLog(spark, f"{output}/final").commit_table(
            len(result.changes), result.scores
        )
    return create_df_from_rows(
        spark, "round_no int, l1_change double", list(enumerate(result.changes, 1))
    )


def gene_component_leaders(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each component's size, total PageRank and top-ranked gene."""
    genes, edges = _load_graph(spark, source)
    components, pagerank_result = map_concurrently(
        spark,
        lambda algorithm: algorithm(genes, edges),
        [connected_components, pagerank],
    )
    top_gene_id = F.min_by("id", F.struct(-F.round("score", SCORE_DECIMALS), "id"))
    by_component = components.join(pagerank_result.scores, "id").groupBy("component")
    return by_component.agg(
        F.count("*").alias("n_members"),
        F.sum("score").alias("total_score"),
        top_gene_id.alias("leader_id"),
    )


def gene_seed_distances(
    spark: SparkSession,
    source: TableSource,
    *,
    seeds: Sequence[int] | None = None,
    k: int = 10,
) -> DataFrame:
    """Return each gene's nearest seed and its distance in hops, treating edges as undirected.

    ``seeds`` is a sequence of gene IDs and defaults to the top ``k`` genes by PageRank.
    """
    genes, edges = _load_graph(spark, source)
    if seeds is None:
        return nearest_seeds(genes, edges, _top_k_by_pagerank(genes, edges, k))
    return nearest_seeds(
        genes, edges, create_df_from_columns(spark, "id bigint", seeds)
    )


def _top_k_by_pagerank(genes: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    return top_k(
        pagerank(genes, edges).scores,
        [F.round("score", SCORE_DECIMALS).desc(), "id"],
        k,
    )


def _parse_dump(spark: SparkSession, source: TableSource, table: str) -> DataFrame:
    lines = read_table(spark, source, "dump_lines", file_name=f"{table}.sql")
    return {"nodes": parse_nodes, "edges": parse_edges}[table](lines.select("line"))


def _read_genes(spark: SparkSession, source: TableSource) -> DataFrame:
    return (
        _parse_dump(spark, source, "nodes")
        .groupBy("id")
        .agg(F.min("symbol").alias("symbol"))
    )


def _edges(spark: SparkSession, source: TableSource) -> DataFrame:
    return _parse_dump(spark, source, "edges").toDF("src", "dst")


def _load_graph(
    spark: SparkSession, source: TableSource
) -> tuple[DataFrame, DataFrame]:
    """Return the genes and the edges between them. Each dump is parsed once and materialized."""
    genes, edges = map_concurrently(
        spark, store, [_read_genes(spark, source), _edges(spark, source)]
    )
    return genes, induced_edges(edges, genes)
