"""Mix sources to target sizes by entropy balancing (Hainmueller, 2012), using only DataFrames.

Each document gets a sampling rate: its expected number of copies, up to a cap. The rates minimize
relative entropy from a uniform rate of 1, subject to each source meeting its token target. The
convex dual has one Lagrange multiplier per source and tilts the rates exponentially:
``rate = min(cap, exp(multiplier * size))``. Its Hessian is diagonal, so a Newton step for all
sources is a single aggregation over a size histogram, and the multipliers stay in a DataFrame.

Rates are rounded by Pareto sampling (Rosén, 1997): each document gets ``floor(rate)`` copies, and
extra copies are assigned in an order that favours large fractional parts until the target is met.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillwort.llm.columns import packed, unpack_columns
from quillwort.plans.numbering import add_row_numbers, add_running_totals
from quillwort.plans.scratch import ScratchSpace
from quillwort.plans.skew import lookup_join

TOLERANCE = 1e-4
MAX_NEWTON_STEPS = 100
PRIORITY_BINS = 1024
MAX_SORTED_ROWS = 10_000


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, by code point, nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], start=0
    )
    return sources.select(
        "source", F.lit(list(cycle))[F.col("pos") % len(cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 2,
    length_tilt: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target``, ``rate`` and ``copies`` to ``docs (doc_id, source, size)``.

    A budget of ``total_share`` times the total size is split across sources in proportion to
    ``weights (source, weight)``. Each target is capped at ``max_copies`` times the source's size,
    and the excess is redistributed to the other sources. A source's sampled size differs from its
    target by at most half its longest document. With ``length_tilt=1`` entropy is measured over
    documents, so the rates of long documents change most; with 0 it is measured over tokens, and
    the rate is uniform within a source.

    Null is treated as a regular source. Duplicate weight rows are summed, and a source without a
    positive weight gets no copies. Null or negative sizes count as 0. Random draws depend only on
    ``seed``, id, source and size, so results are deterministic. Rows that are duplicates on these
    are numbered so that each gets an independent draw.
    """
    if total_share < 0 or max_copies < 1 or not 0 <= length_tilt <= 1:
        raise ValueError(
            "need a share of at least 0, at least one copy and a tilt from 0 to 1"
        )
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    draw = _uniform_hash("doc_id", "source", size, F.lit(seed))
    rows = packed(docs, group=_source_join_key(), size=size, draw=draw)
    feature = F.pow("size", length_tilt)
    uncapped_rate = F.exp(F.col("multiplier") * feature)
    rate = F.coalesce("fixed_rate", F.least(uncapped_rate, F.lit(max_copies)))

    with ScratchSpace(docs.sparkSession) as scratch:
        rows, narrow_rows = _with_unique_draws(rows, scratch)
        histogram = scratch.store(narrow_rows.groupBy("group", "size").count())
        targets = _compute_source_targets(
            histogram, weights, total_share, max_copies, scratch
        )
        multipliers = _solve_dual(
            histogram, targets, feature, rate, max_copies, scratch
        )
        with_rates = lookup_join(narrow_rows, multipliers, "group").withColumn(
            "rate", rate
        )
        sampling_plan = scratch.keep(
            multipliers.join(_compute_priority_cutoffs(with_rates, scratch), "group")
        )

    mixed = lookup_join(rows, sampling_plan, "group").withColumn("rate", rate)
    copies = F.floor("rate") + (_rounding_priority() < F.col("cutoff")).cast("long")
    new_columns = {name: F.col(name) for name in ("source_size", "target", "rate")}
    return unpack_columns(mixed, **new_columns, copies=copies)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times."""
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return unpack_columns(packed(mixed, repeat=repeats))


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source"))


def _uniform_hash(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / (1 << 52)


def _with_unique_draws(
    rows: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Rehash duplicate draws and return the rows and a materialized projection without ``row``.

    Only rows with a duplicate draw are shuffled.
    """
    narrow_rows = scratch.store(rows.drop("row"))
    duplicate_draws = (
        narrow_rows.groupBy("draw").count().filter("count > 1").select("draw")
    )
    duplicate_draws, n_duplicates = scratch.store_and_count(duplicate_draws)
    if not n_duplicates:
        return rows, narrow_rows
    duplicate_draws = scratch.keep(duplicate_draws)
    duplicate_rows = lookup_join(rows, duplicate_draws, "draw", "left_semi")
    numbered = add_row_numbers(
        duplicate_rows, ["draw", F.xxhash64(F.col("row").cast("string"))]
    )
    redrawn = numbered.withColumn("draw", _uniform_hash("draw", "pos")).drop("pos")
    return tuple(
        lookup_join(df, duplicate_draws, "draw", "left_anti").unionByName(
            redrawn.select(df.columns)
        )
        for df in (rows, narrow_rows)
    )


def _compute_source_targets(
    histogram: DataFrame,
    weights: DataFrame,
    total_share: float,
    max_copies: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return ``group``, ``source_size`` and ``target``, allocating the budget by water-filling.

    Sources reach their caps in ascending order of size per weight. Capping any prefix of that order
    gives a candidate level (budget per unit of weight) for the rest; the true level is the maximum.
    """
    size_rows = histogram.select(
        "group", F.expr("size * count AS size"), F.lit(0.0).alias("weight")
    )
    weight_rows = weights.select(
        _source_join_key(), F.lit(None), F.col("weight").cast("double")
    )
    aggs = F.sum("size").alias("source_size"), F.expr(
        "greatest(sum(weight), 0) AS weight"
    )
    source_totals = size_rows.union(weight_rows).groupBy("group").agg(*aggs)
    sources, totals = scratch.store_and_measure(
        source_totals.filter("source_size IS NOT NULL"),
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    cap = max_copies * F.col("source_size")
    weight = F.col("weight")
    cumulative = add_running_totals(
        sources.filter(weight > 0), [cap / weight], {"caps": cap, "weights": weight}
    )
    remaining_budget = total_share * (totals["size"] or 0) - (F.col("caps") - cap)
    remaining_weight = F.greatest(
        (totals["weight"] or 0) - (F.col("weights") - weight), weight
    )
    level = cumulative.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    return sources.select(
        "group", "source_size", F.least(level * weight, cap).alias("target")
    )


def _solve_dual(
    histogram: DataFrame,
    targets: DataFrame,
    feature: Column,
    rate: Column,
    max_copies: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Solve for each source's ``multiplier``, or set ``fixed_rate`` if its target is 0 or its cap.

    Newton steps use the log of the token count, which linearizes the exponential. Each source keeps
    a bracket around its root and falls back to bisection whenever a step would leave it.
    """
    target = F.col("target")
    multiplier = F.col("multiplier")
    tokens = F.col("tokens")
    is_capped = target >= max_copies * F.col("source_size")
    fixed_rate = F.when(target == 0, 0.0).when(is_capped, max_copies)
    bracket = {"low": F.lit(float("-inf")), "high": F.lit(float("inf"))}
    state = targets.withColumns(
        {"fixed_rate": fixed_rate, "multiplier": F.lit(0.0), **bracket}
    )

    expected_tokens = F.col("count") * F.col("size") * rate
    slope = F.sum(
        F.when((rate < max_copies) | (multiplier == 0), expected_tokens * feature)
    )
    is_converged = F.abs(tokens - target) <= TOLERANCE * target
    low = F.when(tokens < target, multiplier).otherwise(F.col("low"))
    high = F.when(tokens > target, multiplier).otherwise(F.col("high"))
    newton = multiplier - F.log(F.try_divide(tokens, target)) * F.try_divide(
        tokens, "slope"
    )
    next_multiplier = F.when(is_converged, multiplier).when(
        (newton > low) & (newton < high), newton
    )
    updates = {
        "multiplier": next_multiplier.otherwise((low + high) / 2),
        "low": low,
        "high": high,
    }

    for _ in range(MAX_NEWTON_STEPS):
        by_source = lookup_join(histogram, state, "group").groupBy(*state.columns)
        evaluated, metrics = scratch.store_and_measure(
            by_source.agg(F.sum(expected_tokens).alias("tokens"), slope.alias("slope")),
            unsolved=F.count_if(~is_converged),
        )
        if not metrics["unsolved"]:
            return evaluated.select(*targets.columns, "fixed_rate", "multiplier")
        state = evaluated.withColumns(updates).select(*state.columns)
    raise ArithmeticError(
        f"some sources miss their targets after {MAX_NEWTON_STEPS} Newton steps"
    )


def _rounding_priority() -> Column:
    """Return the Pareto sampling priority, from 0 to ``PRIORITY_BINS``; lowest rounds up first."""
    fraction = F.col("rate") - F.floor("rate")
    draw = F.col("draw")
    numerator = draw * (1 - fraction)
    return PRIORITY_BINS * (numerator / (numerator + fraction * (1 - draw)))


def _compute_priority_cutoffs(
    with_rates: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Find the priority ``cutoff`` that brings each ``group`` closest to its target.

    Rows with a priority below the cutoff are rounded up. Cumulative totals per priority bin locate
    the bin that contains the cutoff, and that bin is subdivided until it is small enough to sort.
    """
    rows = with_rates.withColumn("priority", _rounding_priority())
    window = Window.partitionBy("group")
    rows = rows.withColumn("whole", F.floor("rate") * F.col("size"))
    scale = 1
    while True:
        rows = rows.withColumn("bin", F.floor(F.col("priority") * scale))
        bins = rows.groupBy("group", "target", "bin").agg(
            F.sum("size").alias("size"),
            F.sum("whole").alias("whole"),
            F.expr("if(min(priority) < max(priority), count(*), 1) AS n_sorted"),
        )
        cumulative_size = F.sum("whole").over(window) + F.sum("size").over(
            window.orderBy("bin")
        )
        remaining_budget = (F.col("target") - (cumulative_size - F.col("size"))).alias(
            "spare"
        )
        bins = bins.select(
            "group", F.struct("bin", remaining_budget, "n_sorted").alias("at")
        )
        cutoff_bin = F.coalesce(
            F.max(F.when(F.col("at.spare") > 0, F.col("at"))), F.min("at")
        )
        cutoff_bins, metrics = scratch.store_and_measure(
            bins.groupBy("group").agg(cutoff_bin.alias("at")), most=F.max("at.n_sorted")
        )
        candidates = lookup_join(rows, cutoff_bins, "group").filter("bin = at.bin")
        if (metrics["most"] or 0) <= MAX_SORTED_ROWS:
            break
        rows = candidates.withColumns(
            {"target": F.col("at.spare"), "whole": F.lit(0)}
        ).drop("at")
        scale *= PRIORITY_BINS

    candidates = candidates.groupBy("group", "at", "priority").agg(
        F.sum("size").alias("size")
    )
    midpoint = F.sum("size").over(window.orderBy("priority")) - F.col("size") / 2
    flagged = candidates.withColumn(
        "refused", F.when(midpoint > F.col("at.spare"), F.col("priority"))
    )
    cutoff = F.least(
        F.min("refused"), (F.min("at.bin") + 1) / scale, F.lit(PRIORITY_BINS)
    )
    return flagged.groupBy("group").agg(cutoff.alias("cutoff"))
