"""Test that streaming output is independent of micro-batch boundaries, failures and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from quillwort.cli import discover_jobs
from quillwort.jobs import studies
from quillwort.sources import tables
from quillwort.sources.filesystem import CommitLog
from quillwort.streaming import sinks
from tests.support import assert_same_rows


@pytest.fixture
def deliver(awkward, tmp_path, monkeypatch):
    """Return a function that writes selected splits of a table to the source folder.

    Rows are randomly assigned to four splits, and each split is read as one micro-batch.
    """
    monkeypatch.setattr(tables, "FILES_PER_BATCH", 1)
    monkeypatch.setattr(sinks, "MAX_UNMERGED_PARTS", 2)

    def write_splits(table, splits, in_first_split=lambda row: False):
        rows = pq.read_table(f"{awkward}/{table}.parquet")
        row_splits = np.random.default_rng(0).integers(0, 4, rows.num_rows)
        row_splits[[in_first_split(row) for row in rows.to_pylist()]] = 0
        folder = tmp_path / "in" / f"{table}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        for split in splits:
            pq.write_table(
                rows.filter(row_splits == split), folder / f"{split}.parquet"
            )
        return str(folder.parent)

    return write_splits


@pytest.mark.parametrize(
    ("name", "table", "committed"),
    [
        ("prescription_stream_totals", "prescription_lines", False),
        ("news_stream_word_counts", "corpus_lines", True),
        ("sightings_stream_life_lists", "sightings", True),
        ("sequence_stream_verdicts", "sequence_lines", False),
        ("sequence_stream_verdicts", "sequence_lines", True),
    ],
)
def test_output_is_exactly_once_with_crash_before_or_after_commit(
    spark, awkward, deliver, tmp_path, monkeypatch, name, table, committed
):
    def is_reference(row):
        return row.get("file_name") in ("bacteria.fa", "clean.fa")

    def crash_in_second_batch(log, batch_id, record):
        if batch_id != 1 or committed:
            original_commit(log, batch_id, record)
        if batch_id == 1:
            raise OSError("made-up power cut")

    job = discover_jobs()[name]
    output = str(tmp_path / "out")
    original_commit = CommitLog.commit
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(CommitLog, "commit", crash_in_second_batch)
        job(spark, deliver(table, [0, 1], is_reference), output=output)
    recovered_df = job(spark, deliver(table, [2, 3], is_reference), output=output)
    assert_same_rows(recovered_df, job(spark, awkward).toArrow())


def test_scoring_resumes_without_retraining(
    spark, awkward, deliver, tmp_path, monkeypatch
):
    def score(splits):
        source = deliver("corpus_lines", splits, lambda row: row["corpus"] == "train")
        return studies.study_stream_scoring(
            spark, source, output=f"{tmp_path}/out", max_epochs=3
        )

    expected = studies.study_predictions(spark, awkward, max_epochs=3).toArrow()
    assert 0 < score([0, 1]).count() < expected.num_rows
    monkeypatch.delattr(studies, "train_classifier")
    assert_same_rows(score([2, 3]), expected)
    assert_same_rows(score([]), expected)
    assert_same_rows(
        studies.study_predictions(spark, awkward, model=f"{tmp_path}/out"), expected
    )
    for job in (studies.study_top_weighted_words, studies.study_threshold_sweep):
        assert not job(spark, awkward, model=f"{tmp_path}/out").isEmpty()


@pytest.mark.parametrize("key", [[], ["id"]])
def test_compaction_limits_parts_per_commit_record(spark, tmp_path, monkeypatch, key):
    monkeypatch.setattr(sinks, "MAX_UNMERGED_PARTS", 1)
    table = sinks.StreamTable(
        spark, str(tmp_path), StructType.fromDDL("id int, batch int"), key
    )
    for batch in range(9):
        table.write_batch(
            spark.sql(f"SELECT {batch % 3} AS id, {batch} AS batch"), batch
        )
        assert (
            len(CommitLog(spark, str(tmp_path)).latest()["parts"])
            == (batch + 1).bit_count()
        )
    assert_same_rows(
        table.read(), [(batch % 3, batch) for batch in range(6 if key else 0, 9)]
    )


def test_streaming_job_preserves_session_conf_and_stops_queries(spark, awkward):
    original_conf = spark.conf.getAll
    discover_jobs()["prescription_stream_totals"](spark, awkward)
    assert spark.conf.getAll == original_conf and not spark.streams.active
