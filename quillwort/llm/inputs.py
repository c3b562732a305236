"""Helpers for reading input tables and locating tokenizer files for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from quillwort.plans.sizing import get_total_cores, spread
from quillwort.plans.workspace import store

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def read_corpus_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<input_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``documents`` table, partitioned so that expensive work can use every core."""
    return ensure_parallelism(read_corpus_table(spark, input_dir, "documents"))


def ensure_parallelism(docs: DataFrame) -> DataFrame:
    """Repartition and materialize a small table that has too few files to saturate the cluster."""
    if 2 * len(docs.inputFiles()) > get_total_cores(docs.sparkSession):
        return docs
    repartitioned = spread(docs, "doc_id")
    return docs if repartitioned is docs else store(repartitioned)


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``name`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    Executors never read this path.
    """
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)
