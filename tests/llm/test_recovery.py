"""Test that corpus jobs return the same result when executor state is lost after every write."""

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from quillwort.llm import jobs
from tests.support import assert_same_rows, get_data_dir
from tests.test_recovery import simulate_executor_loss


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.conversation_windows,
        jobs.document_jaccard_components,
        jobs.document_licences,
        jobs.document_manifest,
        jobs.document_quality_scores,
        jobs.embedding_top_matches,
        jobs.embedding_whitened_components,
    ],
)
def test_job_recovers_from_repeated_executor_loss(spark, monkeypatch, job):
    data_dir = get_data_dir("sf0.001")
    original_write = DataFrameWriter.parquet
    written_paths = []
    expected = job(spark, data_dir).toArrow()

    def write_with_executor_loss(writer, path, **options):
        original_write(writer, path, **options)
        simulate_executor_loss(spark)
        written_paths.append(path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    result_df = job(spark, data_dir)
    assert_same_rows(result_df, expected)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
    assert written_paths
