"""Decode messages using cipher lookup tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillwort.plans.skew import lookup_join

POSITIONS_PER_PIECE = 4096


def decode_messages(messages: DataFrame, ciphers: DataFrame, key: str) -> DataFrame:
    """Decode each message into ``plain_text`` and ``n_letters``, joining its cipher on ``key``.

    A message row ``(seq, value)`` yields the letter of every cipher row ``(letter, value)`` with
    the same value; unmatched values are dropped. Letters are ordered by ``seq``, then code point.

    Duplicate rows are counted before the join to avoid fan-out. Long messages are assembled in
    pieces across many tasks, so the final aggregation only concatenates the finished pieces.
    """
    symbol_counts = messages.groupBy(
        F.struct(key, "value").alias("code"), "seq"
    ).count()
    letter_counts = ciphers.groupBy(F.struct(key, "value").alias("code"), "letter").agg(
        F.count("*").alias("copies")
    )
    letter_runs = lookup_join(symbol_counts, letter_counts, "code").selectExpr(
        f"code.{key}", "seq", "letter", "repeat(letter, count * copies) AS text"
    )
    pieces = letter_runs.groupBy(
        key, F.expr(f"seq div {POSITIONS_PER_PIECE} AS piece")
    ).agg(_concat_text_in_order("seq", "letter").alias("text"))
    decoded = pieces.groupBy(key).agg(
        _concat_text_in_order("piece").alias("plain_text")
    )
    return decoded.withColumn("n_letters", F.length("plain_text").cast("bigint"))


def _concat_text_in_order(*order_by: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_by, "text")))["text"], ""
    )
