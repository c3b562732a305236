"""Build a Merkle manifest for a document table: one root hash and an inclusion proof per row.

All digests are lowercase hex SHA-256 strings, and parent nodes hash that text. A row's *leaf* is
the digest of its fields. Each source's leaves are sorted by id and hashed in groups of ``fan_out``
(the last group may be smaller), level by level, until one node remains: the source's *subroot*.
The subroots, sorted by source with nulls first, are reduced to the *root* in the same way.

A *block* is a subtree of a few levels. Blocks that start in the same range of the global order form
a *superblock*, so a large source spans many superblocks and small sources share one. The bottom-up
pass reduces blocks to their roots, tier by tier. The top-down pass cogroups each superblock's nodes
with the outer siblings of its blocks. At the leaf tier, that single shuffle completes the local
reduction, concatenates inner and outer proofs, and folds them. Document text is never shuffled.

Null fields hash differently from empty strings. Rows with the same id are ordered by leaf digest,
null ids sort last, and duplicate rows become separate leaves. Columns not in ``FIELDS`` are ignored.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from hashlib import sha256
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from quillwort.plans.numbering import add_row_numbers
from quillwort.plans.scratch import ScratchSpace
from quillwort.plans.skew import lookup_join

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# ``place`` is a node's index among the ``width`` nodes of its ``tree``. ``below`` is the id of the
# lower-tier block that the node is the root of.
_NODES = "tree long, place long, width long, digest string, below long"
_OUTER = (
    "block long, subroot string, root string, lefts array<string>, rights array<string>"
)
_ENTRIES = "id string, leaf string, subroot string, root string, proof_sha256 string"

# A node's concatenated left and right sibling digests at each level, from the bottom up.
Proof = list[tuple[str, str]]


class TreeShape(NamedTuple):
    """Tree layout. ``fan_out`` affects the digests; ``block_levels`` only bounds task memory."""

    fan_out: int = 16
    block_levels: int = 3

    @property
    def block_nodes(self) -> int:
        """Number of nodes at the bottom level of a full block."""
        return self.fan_out**self.block_levels


def build_merkle_manifest(docs: DataFrame, shape: TreeShape = TreeShape()) -> DataFrame:
    """Return ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` and ``proof`` per row.

    A proof lists the ``left`` and ``right`` siblings at each level, and ``proof_sha256`` is their
    combined digest. Use :func:`folded_root` to verify a single row against the root alone.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        proof_fn = partial(_build_leaf_proofs, shape)
        schema = "lefts array<string>, rights array<string>"
        leaves, outer = _group_leaves_and_siblings(
            scratch.store(_compute_leaves(docs)), shape, scratch
        )
        rows = leaves.cogroup(outer).applyInPandas(proof_fn, f"{_ENTRIES}, {schema}")
        proof = F.arrays_zip(
            F.col("lefts").alias("left"), F.col("rights").alias("right")
        )
        return scratch.keep(
            _restore_doc_id(rows.withColumn("proof", proof).drop("lefts", "rights"))
        )


def audit_copy(
    docs: DataFrame, copy: DataFrame, shape: TreeShape = TreeShape()
) -> DataFrame:
    """Verify a ``copy`` of the documents against the manifest of ``docs``, row by row.

    Returns the manifest with ``proof`` replaced by ``folded_root``, the root recomputed from the
    matching row in the copy, and ``verified``, whether that equals the root. An identical row is
    matched if there is one, otherwise the smallest leaf with the same id. If nothing matches,
    ``folded_root`` is null and ``verified`` is false.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        copy_leaves = scratch.store(
            _compute_leaves(copy).select("id_field", "digest").distinct()
        )
        by_digest = copy_leaves.selectExpr("digest", "digest AS intact")
        by_id = scratch.store(
            copy_leaves.groupBy("id_field").agg(F.min("digest").alias("other"))
        )
        joined = lookup_join(
            scratch.store(_compute_leaves(docs)), by_digest, "digest", "left"
        )
        joined = lookup_join(joined, by_id, "id_field", "left")
        paired = joined.selectExpr(
            "doc_id", "source", "digest", "coalesce(intact, other) AS received"
        )
        leaves, outer = _group_leaves_and_siblings(
            scratch.store(paired), shape, scratch
        )
        fold_fn = partial(_folds, shape)
        schema = f"{_ENTRIES}, folded_root string"
        rows = _restore_doc_id(leaves.cogroup(outer).applyInPandas(fold_fn, schema))
        return scratch.keep(rows.withColumn("verified", F.expr("folded_root <=> root")))


def verify_copy(manifest: DataFrame, copy: DataFrame, root: str) -> DataFrame:
    """Verify a ``copy`` against a stored manifest and a trusted ``root``, without the original rows.

    Returns one row per id in either table, including null. ``n_unproven`` counts manifest entries
    whose proof does not reproduce the root. The remaining entries count as ``n_intact`` or
    ``n_missing``, with duplicates matched one to one, and ``n_added`` counts extra rows in the copy.
    ``status`` is the first that applies of ``unproven``, ``altered`` (both missing and added),
    ``missing``, ``added`` and ``intact``. A row removed from both tables cannot be detected.
    """
    is_proven = folded_root(F.col("leaf"), F.col("proof")) == root
    kind = F.when(is_proven, "proven").otherwise("unproven").alias("kind")
    copy_leaves = _compute_leaves(copy).select("doc_id", "digest", F.lit("received"))
    by_leaf = (
        manifest.select("doc_id", "leaf", kind)
        .union(copy_leaves)
        .groupBy("doc_id", "leaf")
    )
    kinds = ("proven", "unproven", "received")
    counts = by_leaf.agg(
        *(F.count_if(F.col("kind") == name).alias(name) for name in kinds)
    )
    by_id = counts.groupBy("doc_id").agg(
        F.expr("sum(least(proven, received)) AS n_intact"),
        F.expr("sum(greatest(proven - received, 0)) AS n_missing"),
        F.expr("sum(greatest(received - proven, 0)) AS n_added"),
        F.expr("sum(unproven) AS n_unproven"),
    )
    status = (
        F.when(by_id.n_unproven > 0, "unproven")
        .when((by_id.n_missing > 0) & (by_id.n_added > 0), "altered")
        .when(by_id.n_missing > 0, "missing")
        .when(by_id.n_added > 0, "added")
    )
    return by_id.withColumn("status", status.otherwise("intact"))


def leaf_digest() -> Column:
    """Return a row's leaf hash, encoding each field as ``<bytes>:<value>``, or ``-`` if null."""
    return F.sha2(F.concat(*map(_length_prefix, FIELDS)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its ``proof`` from :func:`build_merkle_manifest`."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256),
    )


def _length_prefix(field: str) -> Column:
    value = F.col(field).cast("string")
    return F.coalesce(
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")
    )


def _compute_leaves(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long"),
        F.col("source").cast("string"),
        _length_prefix("doc_id").alias("id_field"),
        leaf_digest().alias("digest"),
    )


def _restore_doc_id(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("id").cast("long").alias("doc_id"), *rows.columns[1:])


def _group_leaves_and_siblings(
    leaves: DataFrame, shape: TreeShape, scratch: ScratchSpace
) -> tuple[GroupedData, GroupedData]:
    """Return the leaves and the outer siblings of their blocks, both grouped by superblock."""
    if shape.fan_out < 2 or shape.block_levels < 1:
        raise ValueError(f"{shape} needs two children per node and one level per block")
    leaf_nodes, max_width = _assign_leaf_positions(leaves, scratch)
    lower_tiers, subroots, n_sources = _build_tiers(
        leaf_nodes, max_width, shape, scratch
    )
    ordered = add_row_numbers(subroots.drop("place"), ["tree"], "place", start=0)
    subroot_nodes = ordered.withColumns({"tree": F.lit(0), "width": F.lit(n_sources)})
    upper_tiers, root, _ = _build_tiers(subroot_nodes, n_sources, shape, scratch)

    def propagate(outer: DataFrame, tiers: Sequence[DataFrame]) -> DataFrame:
        for nodes in reversed(tiers):
            cogrouped = _group_by_superblock(nodes, shape).cogroup(
                _group_by_superblock(outer, shape)
            )
            outer = cogrouped.applyInPandas(
                partial(_propagate_proofs, shape), f"{_OUTER}, digest string"
            )
        return outer

    empty_siblings = (
        f"cast(array() AS array<string>) AS {side}" for side in ("lefts", "rights")
    )
    outer = root.selectExpr(
        "below AS block", "digest AS subroot", "digest AS root", *empty_siblings
    )
    outer = propagate(
        propagate(outer, upper_tiers).withColumn("subroot", F.col("digest")),
        lower_tiers[1:],
    )
    return _group_by_superblock(lower_tiers[0], shape), _group_by_superblock(
        outer, shape
    )


def _assign_leaf_positions(
    leaves: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Return the leaves as positioned tree nodes, and the leaf count of the largest source."""
    sort_keys = ["source", F.asc_nulls_last("doc_id"), "digest"]
    numbered = add_row_numbers(leaves, sort_keys, "pos", start=0).withColumn(
        "source", _length_prefix("source")
    )
    spans = numbered.groupBy("source").agg(
        F.min("pos").alias("tree"), F.count("*").alias("width")
    )
    spans, metrics = scratch.store_and_measure(spans, widest=F.max("width"))
    # Pass ids through pandas as strings, because a null would coerce the column to float.
    new_columns = {"place": F.expr("pos - tree"), "id": F.col("doc_id").cast("string")}
    leaf_nodes = lookup_join(numbered, spans, "source").withColumns(new_columns)
    return (
        leaf_nodes.drop("source", "pos", "doc_id", "id_field"),
        metrics["widest"] or 0,
    )


def _build_tiers(
    nodes: DataFrame, widest: int, shape: TreeShape, scratch: ScratchSpace
) -> tuple[list[DataFrame], DataFrame, int]:
    """Reduce ``nodes`` bottom-up and return the tiers, each tree's root and the number of roots."""

    def reduce_blocks(superblock: pd.DataFrame) -> pd.DataFrame:
        size = shape.block_nodes
        block_roots = ((b.nodes[0], b.root) for b in _blocks(superblock, shape))
        return pd.DataFrame(
            (node.tree, node.place // size, -(-node.width // size), root, node.block)
            for node, root in block_roots
        )

    tiers = []
    while not tiers or widest > shape.block_nodes ** len(tiers):
        block_start = F.expr(f"bigint(tree + place - place % {shape.block_nodes})")
        tiers.append(nodes.withColumn("block", block_start))
        superblocks = _group_by_superblock(tiers[-1].drop("id", "received"), shape)
        nodes, n_nodes = scratch.store_and_count(
            superblocks.applyInPandas(reduce_blocks, _NODES)
        )
    return tiers, nodes, n_nodes


def _group_by_superblock(rows: DataFrame, shape: TreeShape) -> GroupedData:
    keyed = rows.withColumn("superblock", F.expr(f"block div {shape.block_nodes}"))
    return keyed.groupBy("superblock")


class _Block:
    """In-memory Merkle subtree for one block, built from its sorted nodes."""

    def __init__(self, nodes: Sequence[Any], shape: TreeShape):
        self.nodes, self._fan_out = nodes, shape.fan_out
        self._levels, level = [], [node.digest for node in nodes]
        for height in range(shape.block_levels):
            if nodes[0].width > shape.fan_out**height:
                self._levels.append(level)
                group_starts = range(0, len(level), shape.fan_out)
                level = [
                    _digest(*level[start : start + shape.fan_out])
                    for start in group_starts
                ]
        (self.root,) = level

    def proof(self, at: int) -> Proof:
        """Return the siblings within this block for the node at offset ``at``."""
        siblings = []
        for level in self._levels:
            start = at - at % self._fan_out
            end = start + self._fan_out
            siblings.append(("".join(level[start:at]), "".join(level[at + 1 : end])))
            at //= self._fan_out
        return siblings


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _blocks(nodes: pd.DataFrame, shape: TreeShape) -> Iterator[_Block]:
    by_block = {}
    for node in nodes.sort_values("place").itertuples():
        by_block.setdefault(node.block, []).append(node)
    return (_Block(members, shape) for members in by_block.values())


def _assemble_proofs(
    shape: TreeShape, nodes: pd.DataFrame, outer: pd.DataFrame
) -> Iterator[tuple[Any, Any, Proof]]:
    """Yield each node of a superblock with its block's ``outer`` row and its full proof."""
    outer_by_block = {row.block: row for row in outer.itertuples()}
    for block in _blocks(nodes, shape):
        outer_row = outer_by_block[block.nodes[0].block]
        outer_proof = list(zip(outer_row.lefts, outer_row.rights))
        for offset, node in enumerate(block.nodes):
            yield node, outer_row, block.proof(offset) + outer_proof


def _propagate_proofs(
    shape: TreeShape, nodes: pd.DataFrame, outer: pd.DataFrame
) -> pd.DataFrame:
    return pd.DataFrame(
        (
            node.below,
            outer_row.subroot,
            outer_row.root,
            *_split_siblings(proof),
            node.digest,
        )
        for node, outer_row, proof in _assemble_proofs(shape, nodes, outer)
    )


def _build_leaf_proofs(
    shape: TreeShape, leaves: pd.DataFrame, outer: pd.DataFrame
) -> pd.DataFrame:
    return pd.DataFrame(
        (*_manifest_entry(leaf, outer_row, proof), *_split_siblings(proof))
        for leaf, outer_row, proof in _assemble_proofs(shape, leaves, outer)
    )


def _folds(shape: TreeShape, leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(
        (
            *_manifest_entry(leaf, outer_row, proof),
            _compute_root_from_proof(leaf.received, proof),
        )
        for leaf, outer_row, proof in _assemble_proofs(shape, leaves, outer)
    )


def _manifest_entry(leaf: Any, outer_row: Any, proof: Proof) -> tuple:
    return (
        leaf.id,
        leaf.digest,
        outer_row.subroot,
        outer_row.root,
        _digest(*map("".join, proof)),
    )


def _split_siblings(proof: Proof) -> tuple[list[str], list[str]]:
    return [left for left, _ in proof], [right for _, right in proof]


def _compute_root_from_proof(digest: str | None, proof: Proof) -> str | None:
    if pd.isna(digest):
        return None
    for left, right in proof:
        digest = _digest(left, digest, right)
    return digest
