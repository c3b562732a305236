import csv
import json
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from quillwort import cli
from quillwort.jobs import (
    club_questions,
    club_summaries,
    club_tables,
    prescriptions,
    sequences,
)
from quillwort.sources.catalog import Database
from quillwort.sources.filesystem import CommitLog
from quillwort.sources.lines import read_lines
from quillwort.sources.tables import SCHEMAS, read_table
from quillwort.streaming.text_files import append_text_files
from tests.awkward_tables import make_edge_case_tables
from tests.support import assert_same_rows, get_physical_plan, tuples


def read_text_rows(folder: Path) -> list[list[str]]:
    """Read the rows of all CSV part files in file name order, skipping headers."""
    rows = []
    for part in sorted(folder.glob("part-*")):
        with part.open(newline="", encoding="utf-8") as file:
            rows += list(csv.reader(file))[1:]
    return rows


def stringify_rows(rows: list[tuple]) -> list[list[str]]:
    return [["" if value is None else str(value) for value in row] for row in rows]


def write_as_text(table: str, folder: Path) -> None:
    files = defaultdict(list)
    for _, *path_parts, line in make_edge_case_tables()[table]:
        path = folder.joinpath(table, *path_parts)
        files[path / "part.txt" if table == "corpus_lines" else path].append(
            line + "\n"
        )
    for path, lines in files.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(lines), encoding="utf-8")


def ingest_text_files(spark, source, transform=lambda lines: lines):
    name = "sequence_lines"
    return append_text_files(
        spark, source, name, transform, SCHEMAS[name], f"{source}/out"
    )


def test_read_lines_includes_folder_and_file_name(spark, tmp_path):
    (tmp_path / "a b+c").mkdir()
    (tmp_path / "a b+c" / "100% new.txt").write_text("one\n\n two \n")
    lines = tuples(read_lines(spark, str(tmp_path)))
    assert {row[1:3] for row in lines} == {("a b+c", "100% new.txt")}
    assert [row[3] for row in lines] == ["one", "", " two "]


def test_line_ids_are_stable_across_file_splits_and_streaming(spark, tmp_path):
    folder = tmp_path / "sequence_lines"
    source = str(tmp_path)
    folder.mkdir()
    (folder / "long file.fa").write_text("".join(f"line {n % 7}\n" for n in range(300)))
    (folder / "ends.fa").write_bytes(b"\xef\xbb\xbfa\r\n\r\nb\rc\n\n")
    (folder / "empty.fa").touch()
    expected = tuples(read_table(spark, source, "sequence_lines"))
    assert [row[2] for row in expected if row[1] == "ends.fa"] == [
        "a",
        "",
        "b",
        "c",
        "",
    ]
    assert len({row[0] for row in expected}) == 305

    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", 500)
    assert tuples(read_table(small_split_session, source, "sequence_lines")) == expected
    assert tuples(ingest_text_files(small_split_session, source)) == expected


def test_line_ids_stay_unique_and_stable_on_hash_collision(
    spark, tmp_path, monkeypatch
):
    def write_files(*names):
        for name in names:
            (folder / name).write_text("".join(f"{n}\n" for n in range(20)))

    def assert_valid_line_ids(rows, n_files):
        assert len({line_id for line_id, *_ in rows}) == len(rows) == 20 * n_files
        assert (
            len({(name, line_id - int(line)) for line_id, name, line in rows})
            == n_files
        )

    def failing_transform(lines):
        raise OSError("made-up power cut")

    monkeypatch.setattr("quillwort.sources.lines.HASHED_ID_BITS", 5)
    monkeypatch.setattr("quillwort.sources.tables.FILES_PER_BATCH", 2)
    folder = tmp_path / "sequence_lines"
    source = str(tmp_path)
    folder.mkdir()
    write_files("m.fa")
    initial_rows = tuples(ingest_text_files(spark, source))
    write_files("[a] 100%.fa", "{b+}*.fa", "z.fa")
    with pytest.raises(OSError, match="power cut"):
        ingest_text_files(spark, source, failing_transform)
    assert_valid_line_ids(
        rows_after_restart := tuples(ingest_text_files(spark, source)), 4
    )
    assert set(initial_rows) < set(rows_after_restart)
    assert_valid_line_ids(tuples(read_table(spark, source, "sequence_lines")), 4)


def test_read_table_prunes_files_and_skips_unused_line_ids(spark, tmp_path):
    # The archive is deliberately corrupt, so the read fails unless the file is pruned.
    for name, content in {
        "news/a.txt": "wanted",
        "train/b.gz": "not an archive",
    }.items():
        (tmp_path / "corpus_lines" / name).parent.mkdir(parents=True)
        (tmp_path / "corpus_lines" / name).write_text(content)
    lines = read_table(spark, str(tmp_path), "corpus_lines", corpus="news")
    assert [row[1:] for row in tuples(lines)] == [("news", "wanted")]
    assert get_physical_plan(lines.select("line")).count("FileScan") == 1


@pytest.mark.parametrize(
    ("table", "job"),
    [
        ("dump_lines", "gene_graph_load"),
        ("dump_lines", "cipher_decode_messages"),
        ("prescription_lines", "prescription_load_clean"),
        ("prescription_lines", "prescription_stream_totals"),
        ("sequence_lines", "sequence_classify"),
        ("sequence_lines", "sequence_stream_verdicts"),
        ("corpus_lines", "news_dictionary"),
        ("corpus_lines", "news_stream_word_counts"),
        ("corpus_lines", "study_stream_scoring"),
        ("corpus_lines", "abstract_knn_leave_one_out"),
        ("journal_lines", "journal_lines_load"),
    ],
)
def test_job_results_match_for_raw_text_and_parquet_sources(
    spark, awkward, tmp_path, table, job
):
    write_as_text(table, tmp_path)
    run = cli.discover_jobs()[job]
    settings = {"max_epochs": 2} if job.startswith("study") else {}
    results = (run(spark, source, **settings) for source in (str(tmp_path), awkward))
    assert_same_rows(*(df.drop("line_id").toArrow() for df in results))


def test_load_is_idempotent_and_preserves_all_rows(spark, awkward, tmp_path):
    def load():
        club_tables.club_tables_load(
            spark, awkward, output=str(tmp_path), database="twice"
        )
        return tuples(spark.table("twice.sightings"))

    initial_rows = load()
    (load_dir,) = (tmp_path / "sightings").glob("load-*")
    assert_same_rows(
        spark.read.parquet(str(load_dir)).drop("outcome"),
        make_edge_case_tables()["sightings"],
    )
    assert load() == initial_rows
    assert Database(spark, "twice", str(tmp_path)).table_names() == sorted(
        club_tables.PRIMARY_KEYS
    )


def test_load_keeps_min_sighting_id_per_key(spark, awkward, any_size):
    ids_by_key = defaultdict(list)
    for sight_id, *key in make_edge_case_tables()["sightings"]:
        ids_by_key[tuple(key)] += [] if sight_id is None else [sight_id]
    club_tables.club_tables_load(spark, awkward)
    for sight_id, *key in tuples(spark.table("club.sightings")):
        assert sight_id == min(ids_by_key[tuple(key)], default=None)


def test_report_writes_sorted_answers_and_registers_views(spark, awkward, tmp_path):
    for version in ("answers", "answers-2"):
        club_tables.club_questions_report(spark, awkward, output=str(tmp_path))
        assert len(list((tmp_path / version).iterdir())) == len(
            club_questions.QUESTIONS
        )
    for name in ("01_observers_at_location", "09_monthly_flower_coverage"):
        assert read_text_rows(tmp_path / "answers" / name) == stringify_rows(
            tuples(spark.table(name[3:]))
        )


def test_export_is_sorted_across_part_files(spark, awkward, tmp_path, as_if_large):
    df = club_summaries.sightings_sorted_export(
        spark, awkward, output=str(tmp_path / "out")
    )
    assert len(list(tmp_path.glob("out/part-*"))) > 1
    assert read_text_rows(tmp_path / "out") == stringify_rows(tuples(df))


@pytest.mark.parametrize(
    "job", ["prescription_cost_by_period", "prescription_top_practices"]
)
def test_report_writes_single_sorted_file(spark, awkward, tmp_path, job, as_if_large):
    df = getattr(prescriptions, job)(spark, awkward, output=str(tmp_path / "out"))
    assert len(list(tmp_path.glob("out/part-*"))) == 1
    assert read_text_rows(tmp_path / "out") == stringify_rows(tuples(df))


def test_sequence_classify_writes_bacterial_sample_summary(spark, awkward, tmp_path):
    classified_df = sequences.sequence_classify(spark, awkward, output=str(tmp_path))
    verdicts = [verdict for _, verdict in tuples(classified_df)]
    summary = json.loads((tmp_path / "summary.json").read_text())
    assert summary == {
        "n_samples": len(verdicts),
        "n_bacterial": verdicts.count("Bacteria"),
    }


def test_existing_output_is_not_overwritten(spark, awkward, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="already exists"):
        prescriptions.prescription_load_clean(spark, awkward, output=str(tmp_path))
    assert (tmp_path / "keep.txt").read_text() == "mine"


def test_reader_keeps_snapshot_after_table_is_replaced(spark, tmp_path):
    table = Database(spark, "versions", str(tmp_path / "it's")).load_table(
        "ids", spark.range(3)
    )
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 1"))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)


def test_create_table_does_not_drop_managed_table(spark, tmp_path):
    database = Database(spark, "managed", str(tmp_path))
    spark.range(3).write.saveAsTable("managed.ids")
    with pytest.raises(ValueError, match="not external"):
        database.create_table("ids", "id bigint")
    assert spark.table("managed.ids").count() == 3


def test_commit_log_returns_latest_record_and_rejects_duplicate_commits(
    spark, tmp_path
):
    log = CommitLog(spark, str(tmp_path))
    assert log.latest() is None
    for version in (9, 10, 2):
        log.commit(version, {"number": version})
    assert log.latest() == {"number": 10}
    with pytest.raises(FileExistsError):
        log.commit(10, {})


def test_cli_passes_settings_saves_output_and_lists_jobs(
    spark, awkward, tmp_path, capsys
):
    cli.main(
        ["run", "news_word_count_top", awkward, "k=3", "--save", str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.discover_jobs())


def test_streaming_raw_files_matches_batch_results(spark, awkward, tmp_path):
    for table in ("sequence_lines", "corpus_lines"):
        write_as_text(table, tmp_path)
    jobs, source = cli.discover_jobs(), str(tmp_path)
    verdicts_df = jobs["sequence_stream_verdicts"](spark, source).drop("line_id")
    assert_same_rows(verdicts_df, jobs["sequence_classify"](spark, awkward).toArrow())
    stream_result, batch_result = (
        jobs[name](spark, source, max_epochs=2).toArrow()
        for name in ("study_stream_scoring", "study_predictions")
    )
    assert_same_rows(stream_result, batch_result)
