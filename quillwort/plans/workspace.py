"""Materialize intermediate results in shared storage so that they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir:
            if not is_local(spark):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="quillwort-")
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def make_unique_name(prefix: str) -> str:
    """Generate a file name that is unique across runs and retries, so nothing is overwritten."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{make_unique_name(prefix)}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Log and return the output directory, defaulting to a new path in the shared directory."""
    resolved_dir = str(output_dir or make_unique_path(spark, prefix))
    log.info("output goes to %s", resolved_dir)
    return resolved_dir


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for the config keys that the session has not already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the context, such as across loop iterations.

    Lineage is preserved, so lost partitions are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a reliable checkpoint, truncating the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a path that must not already exist, and read them back.

    Unlike a checkpoint, the result has accurate size statistics for join planning and supports
    column pruning.
    """
    path = path or make_unique_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, path: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize and count ``rows`` in one pass, using :func:`materialize_and_measure`."""
    materialized_df, metrics = materialize_and_measure(rows, path, n=F.count("*"))
    return materialized_df, metrics["n"]


def materialize_and_measure(
    rows: DataFrame, path: str | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows``, or store them at ``path``, and compute ``metrics`` in the same pass.

    The metrics are aggregated in the final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    observed = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return (store(observed, path) if path else materialize(observed)), observation.get
