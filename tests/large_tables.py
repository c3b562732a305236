"""Override limits and Spark settings so small test inputs exercise the large-table code paths."""

from contextlib import contextmanager

import pytest

SMALL_LIMIT_OVERRIDES = {
    "quillwort.models.cross_validation.MIN_TASK_ENTRIES": 10,
    "quillwort.models.mixture.OUTCOMES_PER_SHARD": 20,
    "quillwort.models.networks.averaging.VERSIONS_PER_SHARD": 300,
    "quillwort.models.networks.dealing.CHUNK_ACTIVATIONS": 500,
    "quillwort.models.text_classifier.MIN_TASK_ENTRIES": 10,
    "quillwort.operators.cooccurrence.BUFFER_PAIRS": 20,
    "quillwort.operators.cooccurrence.CHUNK_WORDS": 30,
    "quillwort.operators.decoding.POSITIONS_PER_PIECE": 3,
    "quillwort.operators.neighbours.documents.DOCUMENTS_PER_CELL": 2,
    "quillwort.operators.neighbours.documents.ENTRIES_PER_LOAD": 12,
    "quillwort.operators.neighbours.documents.MAX_BROADCAST_LOAD": 0,
    "quillwort.operators.neighbours.first_radii.BLOCK_DOCUMENTS": 6,
    "quillwort.operators.neighbours.hamming_kernel.BLOCK_PAIRS": 50,
    "quillwort.operators.neighbours.list_walk.DENSE_WEIGHTS": 1000,
    "quillwort.operators.neighbours.list_walk.FIRST_STRETCH": 4,
    "quillwort.operators.neighbours.list_walk.STEP_WORDS": 3000,
    "quillwort.operators.neighbours.outliers.MIN_SCREENED_PACKS": 0,
    "quillwort.operators.neighbours.outliers.SPARE_CANDIDATES": 2,
    "quillwort.operators.neighbours.pivot_tree.FAN_OUT": 5,
    "quillwort.operators.neighbours.pivot_tree.POINTS_PER_CELL": 16,
    "quillwort.operators.neighbours.segment_probes.ENTRIES_PER_CELL": 20,
    "quillwort.operators.neighbours.segment_probes.MAX_CELLS_IN_BLOCKS": -1,
    "quillwort.operators.neighbours.sequence_hashing.KEYS_PER_CELL": 2,
    "quillwort.operators.neighbours.sequences.MAX_BROADCAST_BASES": -1,
    "quillwort.operators.neighbours.sparse_kernel.BLOCK_PAIRS": 100,
    "quillwort.operators.pagerank.EDGES_PER_SHARD": 4,
    "quillwort.operators.pagerank.MIN_TASK_EDGES": 1,
    "quillwort.operators.ranges.KEYS_PER_BLOCK": 7,
    "quillwort.plans.numbering.MIN_SLICE_BYTES": 1,
    "quillwort.plans.reduction.FAN_IN": 2,
    "quillwort.plans.semi_joins.FILTER_WORDS": 2,
    "quillwort.plans.sizing.MIN_TASK_BYTES": 1,
    "quillwort.plans.skew.HOT_KEY_ROWS": 5,
    "quillwort.plans.skew.MAX_BROADCAST_BYTES": -1,
    "quillwort.plans.skew.MIN_PROBED_BYTES": 0,
    "quillwort.plans.skew.SKEW_PROBE_FRACTION": 1.0,
    "quillwort.plans.tiles.MAX_INLINE_CELLS": 1,
    "quillwort.plans.tiles.TILE_ROWS": 24,
}
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
}


@contextmanager
def large_table_routes(spark):
    with pytest.MonkeyPatch.context() as patch:
        for name, value in SMALL_LIMIT_OVERRIDES.items():
            patch.setattr(name, value)
        for name, value in MANY_PARTITIONS_CONF.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name in MANY_PARTITIONS_CONF:
                spark.conf.unset(name)
