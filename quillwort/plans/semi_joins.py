"""Joins that prefilter the wide side with a Bloom filter, so only possible matches are shuffled.

The keys of the narrow side are inserted into a blocked Bloom filter (Putze, Sanders and Singler,
2007): each key sets a few bits in one of ``FILTER_WORDS`` longs. This bounds the broadcast size
regardless of the number of keys. The filter has no false negatives, and its false positive rate is
about 4% at 8 million keys and 50% at 32 million. An exact join follows, so results never depend on
the filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.plans.skew import lookup_join

FILTER_WORDS = 1 << 20
BITS_PER_KEY = 3


def lookup_by_key(
    rows: DataFrame, keys_df: DataFrame, key: str, by: str | None = None
) -> DataFrame:
    """Inner join ``keys_df`` to ``rows``, using one arbitrary row of ``rows`` per key.

    ``rows`` is deduplicated map-side, so hot keys need no salting. ``by`` optionally names a
    cheaper-to-compute part of the join key for the Bloom filter to use. ``keys_df`` is read twice.
    """
    candidates = _bloom_filter_join(rows, keys_df, by or key, "left_semi")
    return candidates.dropDuplicates([key]).join(keys_df, key)


def anti_join_by_key(
    rows: DataFrame, keys_df: DataFrame, key: str, by: str | None = None
) -> DataFrame:
    """Return the rows whose key is not in ``keys_df``; see :func:`lookup_by_key` for ``by``.

    ``rows`` is read twice. Rows that the Bloom filter rules out as matches are not shuffled.
    """
    unmatched, candidates = (
        _bloom_filter_join(rows, keys_df, by or key, how)
        for how in ("left_anti", "left_semi")
    )
    return unmatched.unionByName(lookup_join(candidates, keys_df, key, "left_anti"))


def _bloom_filter_join(
    rows: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    """Semi or anti join ``rows`` against a Bloom filter built from ``keys_df``."""
    word_index = F.pmod(F.xxhash64(key), FILTER_WORDS)
    mask = F.expr(
        " | ".join(f"shiftleft(1L, hash({key}, {n}) & 63)" for n in range(BITS_PER_KEY))
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    all_bits_set = mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    return rows.join(
        F.broadcast(bloom_filter), (word_index == F.col("_word")) & all_bits_set, how
    )
