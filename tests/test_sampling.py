from collections import Counter

import numpy as np
import pytest

from quillwort.jobs import journal_lines
from quillwort.operators.sampling import Sampler
from quillwort.sources.tables import read_table
from tests.support import tuples


def compute_max_interval_error(samples, population):
    """Return the largest gap between any interval's sample fraction and population fraction."""
    counts = Counter(samples)
    assert set(counts) == set(population)
    cdf_diff = np.cumsum(
        [counts[x] / len(samples) - 1 / len(population) for x in sorted(population)]
    )
    return np.ptp(cdf_diff)


def get_training_labels(spark, source):
    train_df = journal_lines.read_valid_lines(spark, source).where("folder = 'train'")
    return dict(tuples(train_df.select("line_id", "label")))


def test_per_class_sampling_is_uniform_and_includes_blank_lines(spark, awkward):
    samples_pdf = journal_lines.journal_sample_per_class(spark, awkward).toPandas()
    lines_df = read_table(spark, awkward, "journal_lines")
    labels_by_id = get_training_labels(spark, awkward)
    assert set(samples_pdf.label) == set(labels_by_id.values())
    assert (samples_pdf.kept == samples_pdf.line_id.isin(labels_by_id)).all()
    for label, group_pdf in samples_pdf.groupby("label"):
        population_pdf = lines_df.where(
            f"folder = 'train' AND file_name = 'journal_{label}.txt'"
        ).toPandas()
        assert sorted(group_pdf.draw_no) == list(range(10_000))
        assert (
            compute_max_interval_error(
                group_pdf.line_id.tolist(), population_pdf.line_id.tolist()
            )
            < 0.03
        )


def test_minibatches_are_uniform_and_labels_align_with_ids(spark, awkward):
    batches_pdf = journal_lines.journal_minibatches(spark, awkward).toPandas()
    ids = np.stack(batches_pdf.line_ids)
    labels = np.stack(batches_pdf.labels)
    labels_by_id = get_training_labels(spark, awkward)
    assert sorted(batches_pdf.step) == list(range(10_000)) and ids.shape == (
        10_000,
        100,
    )
    assert np.array_equal(np.vectorize(labels_by_id.get)(ids), labels)
    assert compute_max_interval_error(ids.ravel().tolist(), labels_by_id) < 0.005


def test_sampling_depends_on_seed_not_row_order(spark, awkward, as_if_large):
    def sample_batches(df, seed):
        source = {"journal_lines": df}
        return tuples(
            journal_lines.journal_minibatches(spark, source, steps=5, seed=seed)
        )

    lines_df = read_table(spark, awkward, "journal_lines")
    assert (
        sample_batches(lines_df, 1)
        == sample_batches(lines_df.repartition(3, "line"), 1)
        != sample_batches(lines_df, 2)
    )


def test_balanced_sampling_is_uniform_across_classes(spark):
    df = spark.range(1000).selectExpr("id AS key", "least(id, 2) AS label")
    counts_df = (
        Sampler(df, "key", "label")
        .draw_balanced(30_000, seed=0)
        .groupBy("label")
        .count()
    )
    assert dict(tuples(counts_df)) == pytest.approx(
        dict.fromkeys(range(3), 10_000), rel=0.05
    )


def test_empty_input_returns_no_samples(spark, empty):
    assert journal_lines.journal_minibatches(spark, empty).count() == 0
    assert journal_lines.journal_sample_per_class(spark, empty).count() == 0
