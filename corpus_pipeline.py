"""Corpus pipeline: quality filtering, line and near-duplicate removal, mixing and tokenization.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read
back as the next stage's ``docs``, so losing an executor recomputes at most part of one stage. All
stages except the last preserve their input columns, including any extra ones.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quillwort.llm import stages
from quillwort.llm.inputs import ensure_parallelism, read_corpus_table
from quillwort.llm.text_batches import SMALL_BATCH_CONF
from quillwort.plans.workspace import default_settings, resolve_output_dir, store

STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", stages.filter_by_quality),
    ("line_dedup", stages.remove_repeated_lines),
    ("near_dedup", stages.remove_near_duplicates),
    ("mixing", stages.mix_to_weights),
    ("sentencepiece", stages.encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, *, output: str | None = None) -> DataFrame:
    """Run each stage on the ``documents`` table, writing its result to ``<output>/<name>``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output = resolve_output_dir(spark, output, "corpus")
    with default_settings(spark, SMALL_BATCH_CONF):
        for name, stage in STAGES:
            docs = store(
                stage(spark, ensure_parallelism(docs), sf_dir), f"{output}/{name}"
            )
    return docs
