"""Posting lists for finding candidate line pairs, kept short even when every word is frequent.

A line is indexed under each word of its prefix. Posting lists grow with the corpus and a self-join
on one would be quadratic, so the exhaustive search partitions them in two lossless ways:

1. Each list is partitioned into bands by set size, and a line probes only the bands it can match.
2. A band with many probes is subpartitioned by a second word. The second word shared by two similar
   sets lies in their prefixes extended by one word (Wang, Li and Feng, SIGMOD 2012). Sets small
   enough to match on one shared word have no word after their prefix, and join on the ``NO_WORD``
   sentinel instead.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillwort.llm import set_joins
from quillwort.llm.line_filters import reach
from quillwort.plans.scratch import ScratchSpace
from quillwort.plans.skew import lookup_join


def build_prefix_index(
    lines: DataFrame, threshold: Fraction, *extra_exprs: str
) -> DataFrame:
    """Explode lines by prefix word (``cell``), selecting the filter columns and ``extra_exprs``."""
    entries = lines.select("*", F.posexplode("prefix").alias("at", "cell"))
    columns = ["cell", "id", "position", "size", "bitmap", reach("at", threshold)]
    return entries.select(*columns, *map(F.expr, extra_exprs))


def build_candidate_lists(
    probe_lines: DataFrame, lines: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Build index entries so that each probe line shares a cell with every one of its matches.

    ``probe_lines`` is a subset of ``lines`` with an added ``home`` column.
    """
    numer, denom = threshold.as_integer_ratio()
    min_size = F.expr(f"(size * {numer}L + {denom - 1}) div {denom}")
    n_later_expr = "size(prefix) - at AS n_later"
    probes = build_prefix_index(
        probe_lines, threshold, "true AS is_probe", "home", n_later_expr
    )
    bands = F.explode(F.sequence(_band(min_size), _band(F.col("reach"))))
    probes = scratch.store(_subpartition_cells(probes, bands))

    # Tiling replicates an item once per probe tile; splitting by second word, once per later word.
    is_skewed = (F.count("*") > set_joins.TILE_LOAD * F.avg("n_later")).alias(
        "is_crowded"
    )
    cells, stats = scratch.store_and_measure(
        probes.groupBy("cell").agg(is_skewed), n_crowded=F.count_if("is_crowded")
    )
    items = build_prefix_index(
        lines, threshold, "false AS is_probe", "id AS home", n_later_expr
    )
    items = lookup_join(_subpartition_cells(items, _band(F.col("size"))), cells, "cell")
    if stats["n_crowded"]:
        probes = scratch.store(
            _split_skewed_cells(lookup_join(probes, cells, "cell"), lines)
        )
        probed_cells = scratch.store(probes.select("cell").distinct())
        items = _split_skewed_cells(scratch.store(items), lines)
        items = lookup_join(items, probed_cells, "cell", "left_semi")
    probes, items = (side.drop("n_later", "is_crowded") for side in (probes, items))
    return probes.unionByName(items)


def _band(size: Column) -> Column:
    return F.floor(F.log2(size))


def _subpartition_cells(entries: DataFrame, subkey: Column) -> DataFrame:
    """Rehash each entry's cell with ``subkey``, replicating the entry if that is a generator."""
    with_subkey = entries.withColumn("part", subkey)
    return with_subkey.withColumn("cell", F.xxhash64("cell", "part")).drop("part")


def _split_skewed_cells(entries: DataFrame, lines: DataFrame) -> DataFrame:
    extended_prefixes = lines.select(
        "id", F.array_append("prefix", F.col("next_word")).alias("words")
    )
    skewed_entries = lookup_join(entries.filter("is_crowded"), extended_prefixes, "id")
    second_word = F.explode(F.expr("slice(words, -n_later, n_later)"))
    return entries.filter("NOT is_crowded").unionByName(
        _subpartition_cells(skewed_entries, second_word).drop("words")
    )
