"""A character-level neural network whose parameters are a DataFrame read only by executors."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.functions.arrays import argmax, softmax
from quillwort.functions.characters import one_hot_features
from quillwort.models.networks.dealing import InputLayout, split_parameters_and_lines
from quillwort.models.networks.layers import (
    SKIP_LAG,
    Parameters,
    forward,
    initial_parameters,
)
from quillwort.models.networks.scoring import RecurrentScorer, SinglePrecisionScorer
from quillwort.operators.relational import distinct_values
from quillwort.plans.batches import flatten_lists, to_list_array
from quillwort.plans.sizing import get_total_cores
from quillwort.plans.skew import lookup_join
from quillwort.plans.workspace import materialize_and_count, store

# Bounds on the number of texts per scoring task. Each task gets its own copy of the parameters.
MIN_TASK_TEXTS, MAX_TASK_TEXTS = 100, 200_000
# Networks with fewer hidden units gain little from single precision.
MIN_SINGLE_PRECISION_UNITS = 256

_WEIGHTS_SCHEMA = "parameter string, row_no int, weights array<double>"


@dataclass(frozen=True)
class Network:
    """An input ``layout``, a ``hidden`` size and weight ``rows (parameter, row_no, weights)``."""

    layout: InputLayout
    hidden: int
    rows: DataFrame

    @classmethod
    def untrained(
        cls,
        spark: SparkSession,
        layout: InputLayout,
        hidden: int,
        classes: int,
        seed: int = 0,
    ) -> "Network":
        """Create a network whose weights are randomly initialized on an executor from ``seed``."""

        def init_weights(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _to_record_batches(
                initial_parameters(layout.body, hidden, classes, seed)
            )

        return cls(
            layout,
            hidden,
            spark.range(0, 1, 1, 1).mapInArrow(init_weights, _WEIGHTS_SCHEMA),
        )

    @classmethod
    def of(
        cls, spark: SparkSession, layout: InputLayout, parameters: Parameters
    ) -> "Network":
        """Create a network from in-memory parameter matrices."""
        weights_df = spark.createDataFrame(
            pa.Table.from_batches(_to_record_batches(parameters))
        )
        return cls(layout, len(parameters["output"]), weights_df)

    @classmethod
    def from_table(cls, models_df: DataFrame) -> dict[str, "Network"]:
        """Load the networks from a union of :meth:`to_table` results, keyed by architecture."""
        shapes_df = (
            models_df.filter("parameter = 'output'")
            .groupBy("model", "positions")
            .count()
        )
        weights_df = models_df.select("model", "parameter", "row_no", "weights")
        return {
            body: cls(
                InputLayout(body, positions),
                hidden,
                weights_df.filter(weights_df.model == body).drop("model"),
            )
            for body, positions, hidden in sorted(shapes_df.collect())
        }

    def to_table(self) -> DataFrame:
        """Return the weight rows with leading ``model`` (architecture) and ``positions`` columns."""
        body, positions = map(F.lit, self.layout)
        return self.rows.select(
            body.alias("model"), positions.cast("int").alias("positions"), "*"
        )

    def covering(self, lines_df: DataFrame) -> "Network":
        """Return this network with zero weights added for unseen input features in ``text``."""
        if not self.layout.has_sparse_input:
            return self
        features_df = lines_df.select(
            F.explode(one_hot_features("text", self.layout.positions))
        )
        keys_df = features_df.selectExpr(
            "'input' AS parameter", "int(col) AS row_no"
        ).distinct()
        joined_df = self.rows.join(keys_df, keys_df.columns, "full")
        weights = F.coalesce("weights", F.array_repeat(F.lit(0.0), self.hidden))
        return Network(
            self.layout, self.hidden, joined_df.withColumn("weights", weights)
        )

    def classify(self, lines_df: DataFrame, for_aggregates: bool = False) -> DataFrame:
        """Score ``text``, adding the ``logits``, ``probabilities`` and ``predicted`` class.

        Texts are deduplicated before scoring. This is cheap compared to inference, and guarantees
        bit-identical results for equal texts, which matrix products of varying shape do not.

        Set ``for_aggregates`` if only means and counts are needed. A wide recurrent network then
        computes its logits to about seven significant digits, in half the time.
        """
        is_single = for_aggregates and self.hidden >= MIN_SINGLE_PRECISION_UNITS
        logits_fn = partial(_compute_logits, self.layout, is_single)
        texts_df, n_texts = materialize_and_count(distinct_values(lines_df, "text"))
        parallelism = min(
            get_total_cores(lines_df.sparkSession), n_texts // MIN_TASK_TEXTS + 1
        )
        n_workers = parallelism * max(
            1, math.ceil(n_texts / (parallelism * MAX_TASK_TEXTS))
        )
        worker_expr = f"int(pmod(xxhash64(text), {n_workers})) AS worker"
        sharded_df = texts_df.selectExpr("text", "text AS scored", worker_expr)
        scores_df = (
            self.layout.deal(sharded_df, self.rows, n_workers)
            .mapInArrow(logits_fn, "text string, logits array<double>")
            .withColumn("probabilities", softmax("logits"))
            .withColumn("predicted", argmax("probabilities"))
        )
        return lookup_join(lines_df, store(scores_df), "text", "left")


def _to_record_batches(parameters: Parameters) -> Iterator[pa.RecordBatch]:
    for name, matrix in parameters.items():
        keys = {
            "parameter": [name] * len(matrix),
            "row_no": np.arange(len(matrix), dtype=np.int32),
        }
        weights = to_list_array(
            matrix.astype(np.float64).ravel(), np.full(*matrix.shape)
        )
        yield pa.record_batch(keys | {"weights": weights})


def _compute_logits(
    layout: InputLayout, is_single: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    param_tables, chunks = split_parameters_and_lines(batches)
    widths = {
        name: len(table["weights"][0])
        for name, table in param_tables.items()
        if table.num_rows
    }
    parameters = {
        name: flatten_lists(table["weights"]).reshape(
            -1, widths.get(name, widths["bias"])
        )
        for name, table in param_tables.items()
    }
    input_row_ids = param_tables["input"]["row_no"].to_numpy()
    scorer_cls = SinglePrecisionScorer if is_single else RecurrentScorer
    scorer = None if layout.has_sparse_input else scorer_cls(layout.body, parameters)
    for chunk in chunks:
        logits = np.empty((chunk.num_rows, widths["output"]))
        if scorer:
            for rows, codes in layout.input_rows(chunk, widths["bias"], SKIP_LAG):
                logits[rows] = scorer.logits(codes)
        else:
            for rows, feature_ids in layout.input_rows(chunk, widths["bias"]):
                logits[rows], _ = forward(
                    layout.body, parameters, layout.among(input_row_ids, feature_ids)
                )
        logits_array = to_list_array(logits.ravel(), np.full(*logits.shape))
        yield pa.record_batch({"text": chunk["scored"], "logits": logits_array})
