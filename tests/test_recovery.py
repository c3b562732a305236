"""Tests that iterative jobs return the same result after repeated executor loss."""

import logging
from contextlib import contextmanager

import pytest

from quillwort.cli import discover_jobs
from tests.support import assert_same_rows


def simulate_executor_loss(spark):
    """Drop all cached blocks and unregister all shuffle output, as if every executor had failed."""
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    for rdd_id in list(sc._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@contextmanager
def losses_at_every_progress_message(spark):
    def inject_failure(record):
        failures.append(record)
        simulate_executor_loss(spark)

    failures = []
    logger = logging.getLogger("quillwort")
    handler = logging.Handler()
    handler.emit = inject_failure
    logger.addHandler(handler)
    try:
        yield failures
    finally:
        logger.removeHandler(handler)


@pytest.mark.parametrize(
    ("name", "settings"),
    [
        ("gene_pagerank_scores", {"tolerance": 0.2}),
        ("study_predictions", {"max_epochs": 3}),
        ("embedding_newton_fit", {}),
    ],
)
def test_iterative_jobs_recover_from_cache_and_shuffle_loss(
    spark, awkward, caplog, name, settings
):
    job = discover_jobs()[name]
    expected = job(spark, awkward, **settings).toArrow()
    caplog.set_level(logging.INFO, "quillwort")
    with losses_at_every_progress_message(spark) as failures:
        assert_same_rows(job(spark, awkward, **settings), expected)
    assert len(failures) >= 2
    assert not spark.sparkContext._jsc.getPersistentRDDs()


@pytest.mark.parametrize("name", ["sightings_sorted_export", "point_outlier_scores"])
def test_result_is_readable_after_executor_loss(spark, awkward, name):
    result_df = discover_jobs()[name](spark, awkward)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df, expected)
