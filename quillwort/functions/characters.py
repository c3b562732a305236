"""Encode lines of text as character codes for the character-level networks.

Each line is encoded as a fixed-length sequence: left padding, then its code points below 256 in
order, then one padding code for each code point that was dropped.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ALPHABET = 256
PAD_CODE = -1


def encode_char_bytes(text: Column | str) -> Column:
    """Encode the code points below 256 as one byte each, a compact format for shuffling lines."""
    return F.encode(F.regexp_replace(text, r"[^\x00-\xFF]+", ""), "ISO-8859-1")


def padded_codes(text: Column | str, seq_len: int) -> Column:
    """Return an array of ``seq_len`` character codes, padded with ``PAD_CODE``."""
    codes = F.transform(F.regexp_extract_all(text, F.lit(r"[\x00-\xFF]"), 0), F.ascii)
    padding = F.array_repeat(F.lit(PAD_CODE), seq_len)
    return F.slice(F.concat(padding, codes, padding), F.length(text) + 1, seq_len)


def one_hot_features(text: Column | str, seq_len: int) -> Column:
    """Return the sorted one-hot indices, ``code * seq_len + position``, excluding padding."""

    def to_feature_index(code: Column, position: Column) -> Column:
        return F.when(code != PAD_CODE, code.cast("bigint") * seq_len + position)

    return F.sort_array(
        F.array_compact(F.transform(padded_codes(text, seq_len), to_feature_index))
    )
