from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quillwort.plans import tiles
from quillwort.plans.numbering import add_row_numbers, add_running_totals
from quillwort.plans.reduction import sum_vectors
from quillwort.plans.skew import flag_first_per_key, lookup_join
from quillwort.plans.workspace import make_unique_path, get_shared_dir, store
from tests.support import assert_same_rows, get_physical_plan, tuples


def get_max_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: 60% identical rows with key 7 and 20% null keys."""
    key_expr = "CASE WHEN id % 5 < 3 THEN 7 WHEN id % 5 = 3 THEN id % 60 END AS key"
    return spark.range(0, 4000, 1, 32).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_spreads_hot_key_across_partitions(
    spark, lopsided, how, as_if_large
):
    lookup_df = spark.range(80).selectExpr("int(id % 40) AS key", "id AS value")
    joined_df = lookup_join(lopsided, lookup_df, "key", how)
    assert_same_rows(joined_df, tuples(lopsided.join(lookup_df, "key", how)))
    assert get_max_partition_fraction(joined_df) < 0.4
    assert "Broadcast" not in get_physical_plan(joined_df)


def test_lookup_join_splits_hot_key_from_single_partition(spark, as_if_large):
    facts_df = spark.range(0, 4000, 1, 1).selectExpr(
        "7 AS key", "id", "map(id, id) AS unhashable"
    )
    assert (
        get_max_partition_fraction(
            lookup_join(facts_df, spark.sql("SELECT 7 AS key"), "key")
        )
        < 0.5
    )


def test_lookup_join_broadcasts_only_small_tables(spark):
    facts_df = spark.range(10)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts_df, spark.range(9), "id", "left")
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_join(facts_df, spark.range(10**9), "id", "left")
    )


def test_flags_exactly_one_first_row_per_key(lopsided, any_size):
    flagged_df = flag_first_per_key(lopsided, ["key"], ["key"], "first")
    assert tuples(flagged_df.filter("first").select("key")) == tuples(
        lopsided.distinct()
    )
    assert flagged_df.count() == lopsided.count()


def test_row_numbering_spreads_duplicates_across_partitions(lopsided, as_if_large):
    numbered_df = add_row_numbers(lopsided, [F.asc_nulls_last("key")])
    assert tuples(numbered_df) == [
        (*row, n) for n, row in enumerate(tuples(lopsided), start=1)
    ]
    assert get_max_partition_fraction(numbered_df) < 0.4


def test_running_totals_accumulate_across_partitions(spark, any_size):
    df = spark.range(0, 500, 1, 4).selectExpr("499 - id AS at", "id % 7 - 3 AS amount")
    totals_df = add_running_totals(df, ["at"], {"total": F.col("amount")})
    assert [row[2] for row in tuples(totals_df)] == list(
        accumulate(row[1] for row in tuples(df))
    )


@pytest.mark.parametrize("segment_size", [1, 2])
def test_tree_reduction_is_complete_and_deterministic(
    spark, segment_size, monkeypatch, any_size
):
    monkeypatch.setattr("quillwort.plans.reduction.SEGMENT_SIZE", segment_size)

    def compute_partial_sums(batches):
        for batch in batches:
            yield np.array([batch.num_rows, np.sqrt(batch["id"]).sum()])

    df = spark.range(0, 1000, 1, 9)
    total = sum_vectors(df, compute_partial_sums, 2)
    assert total == pytest.approx([1000, np.sqrt(np.arange(1000)).sum()])
    assert total.tobytes() == sum_vectors(df, compute_partial_sums, 2).tobytes()
    assert sum_vectors(df.filter("id < 0"), compute_partial_sums, 2) is None


@pytest.mark.parametrize("crowded_cells", [1, 3])
def test_tiles_are_bounded_and_cover_each_pair_once(spark, crowded_cells, as_if_large):
    def sum_item_ids(probes, items):
        size = max(probes.num_rows, items.num_rows)
        total = items["id"].to_numpy().sum()
        return pa.table(
            [probes["id"], [total] * len(probes), [size] * len(probes)], list("its")
        )

    df = spark.range(300).withColumn(
        "cell", F.expr(f"if(id < 200, id % {crowded_cells}, id)")
    )
    tile_sums_df = store(
        tiles.apply_in_tiles(df, df, sum_item_ids, "i long, t long, s long")
    )
    expected_df = df.join(df.groupBy("cell").agg(F.sum("id")), "cell").drop("cell")
    assert tuples(tile_sums_df.groupBy("i").sum("t")) == tuples(expected_df)
    assert tile_sums_df.agg(F.max("s")).first()[0] < 2 * tiles.TILE_ROWS


def test_high_load_rows_produce_smaller_salted_groups(spark):
    df = spark.range(200).selectExpr(
        "id", "0 AS cell", f"{tiles.TILE_ROWS / 20} AS load"
    )
    group_sizes_df = tiles.apply_in_salted_groups(
        df, lambda group: pa.table({"n": [len(group)]}), "n long"
    )
    sizes = [n for (n,) in tuples(group_sizes_df)]
    assert sum(sizes) == 200 and max(sizes) < 40


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    assert make_unique_path(spark, "a").startswith(
        spark.sparkContext.getCheckpointDir()
    )
    assert make_unique_path(spark, "a") != make_unique_path(spark, "a")


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_large_vectors_are_fully_reduced_before_collect(spark, monkeypatch):
    df = spark.range(0, 8, 1, 8)
    size = 400_000
    collected = []
    original_collect = type(df).collect
    monkeypatch.setattr(
        type(df),
        "collect",
        lambda self: collected.extend(original_collect(self)) or collected,
    )
    total = sum_vectors(df, lambda batches: (np.ones(size) for _ in batches), size)
    assert (total == 8).all() and sum(
        len(row["values"]) for row in collected
    ) == total.nbytes
