"""Test that a report is written as one sorted file unless it is too large for a single task."""

import pytest

from quillwort.sources import reports


@pytest.mark.parametrize(("n_rows", "n_files"), [(0, 1), (100, 1), (250, 3)])
def test_report_splits_into_sorted_files_at_limit(
    spark, tmp_path, monkeypatch, n_rows, n_files
):
    monkeypatch.setattr(reports, "REPORT_FILE_ROWS", 100)
    reports.write_report(
        spark.range(n_rows).repartition(4), str(tmp_path / "report"), ["id"]
    )
    files = [
        path.read_text().split() for path in sorted(tmp_path.glob("report/part-*"))
    ]
    assert [lines[0] for lines in files] == ["id"] * n_files
    assert [int(line) for lines in files for line in lines[1:]] == list(range(n_rows))
