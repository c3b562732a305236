"""Joins and rankings that handle data skew by salting hot keys.

Hot keys, including null, are detected by sampling, and only their rows are salted across the
shuffle partitions. Which keys are detected affects partition balance but never the result.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quillwort.plans.sizing import estimate_size_bytes, get_shuffle_partitions
from quillwort.plans.workspace import store

MAX_BROADCAST_BYTES = 10 << 20
MIN_PROBED_BYTES = 1 << 20
HOT_KEY_ROWS = 50_000
# A key outside the top 8 * partition count holds less than 1/8 of an average partition's rows.
HOT_KEYS_PER_PARTITION = 8
# Salts are hash-partitioned, so several per partition are needed for an even distribution.
SALTS_PER_PARTITION = 8
SKEW_PROBE_FRACTION = 0.01


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table that has few rows per key.

    The lookup is broadcast if its estimated size is small enough. Otherwise, the lookup rows of
    each hot key are replicated for every salt value. If ``facts`` is expensive to compute, pass a
    cheaper DataFrame with the same keys as ``like`` to sample for hot keys instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    if _is_broadcastable(lookup):
        return facts.join(F.broadcast(lookup), key, how)
    return _salted_join(facts, lookup, key, how, like)


def wide_lookup_join(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Perform an inner :func:`lookup_join` without ever broadcasting.

    Use this for lookups with long arrays, which need far more memory than their size on disk.
    """
    return _salted_join(facts, lookup.hint("merge"), key, "inner", None)


def _salted_join(
    facts: DataFrame, lookup: DataFrame, key: str, how: str, like: DataFrame | None
) -> DataFrame:
    cast_key = F.col(key).try_cast(facts.schema[key].dataType)
    n_salts = _get_salt_count(facts if like is None else like, [cast_key])
    if n_salts is None:
        return facts.join(lookup, key, how)
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return _add_salt(facts, n_salts).join(replicated, [key, "_salt"], how).drop("_salt")


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup filtered or aggregated from a large table, unless it is broadcastable.

    The optimizer estimates such a lookup to be as large as its source. Once materialized, it may
    prove small enough to broadcast, which avoids shuffling the fact table.
    """
    return lookup if _is_broadcastable(lookup) else store(lookup)


def flag_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` that is true for exactly the first row of each key in order."""

    def flag_first(input_df: DataFrame, *salt_cols: str) -> DataFrame:
        # Lead with a hash so that the sort compares one integer rather than long, similar keys.
        window = Window.partitionBy(F.xxhash64(*keys), *keys, *salt_cols).orderBy(
            *order_by
        )
        return input_df.withColumn(flag_col, F.row_number().over(window) == 1).drop(
            *salt_cols
        )

    n_salts = _get_salt_count(df, keys)
    if n_salts is None:
        return flag_first(df)
    # Flag the first row per (key, salt), then rank those candidates again for each hot key.
    first_pass = store(flag_first(_add_salt(df, n_salts), "_salt"))
    is_candidate = F.col(flag_col) & (n_salts > 1)
    return first_pass.filter(~is_candidate).unionByName(
        flag_first(first_pass.filter(is_candidate))
    )


def _is_broadcastable(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= MAX_BROADCAST_BYTES


def _get_salt_count(df: DataFrame, keys: Sequence[Column | str]) -> Column | None:
    """Return an expression for the number of salts for each row's key, or None if no key is hot."""
    if estimate_size_bytes(df) < MIN_PROBED_BYTES:
        return None
    key_hash = F.xxhash64(*keys)
    counts = df.sample(SKEW_PROBE_FRACTION, seed=0).groupBy(key_hash).count()
    hot_counts = counts.filter(F.col("count") >= HOT_KEY_ROWS * SKEW_PROBE_FRACTION)
    n_partitions = get_shuffle_partitions(df.sparkSession)
    hot_keys = (
        hot_counts.orderBy(F.desc("count"))
        .limit(HOT_KEYS_PER_PARTITION * n_partitions)
        .collect()
    )
    if not hot_keys:
        return None
    salts_needed = (
        SALTS_PER_PARTITION
        * hot_keys[0]["count"]
        / (HOT_KEY_ROWS * SKEW_PROBE_FRACTION)
    )
    n_salts = min(math.ceil(salts_needed), SALTS_PER_PARTITION * n_partitions)
    return F.when(key_hash.isin([row[0] for row in hot_keys]), n_salts).otherwise(1)


def _add_salt(df: DataFrame, n_salts: Column) -> DataFrame:
    # The row hash spreads rows from the same partition, and the partition id spreads identical rows
    # from different partitions. Both are deterministic across task retries.
    hash_cols = (
        f"`{name}`" for name, dtype in df.dtypes if not re.search("map<|variant", dtype)
    )
    salt = F.pmod(F.xxhash64(*hash_cols) % n_salts + F.spark_partition_id(), n_salts)
    return df.withColumn("_salt", F.when(n_salts > 1, salt).otherwise(0).cast("int"))
