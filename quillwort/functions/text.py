"""Column expressions for text processing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from quillwort.functions.arrays import evaluate_once


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of ASCII letters; null text yields an empty array.

    Other characters are stripped first because some of them lowercase to ASCII letters. Java's
    ``Alpha`` class is ASCII-only, and several times faster to negate than a pair of ranges.
    """
    normalized = F.lower(
        F.regexp_replace(F.coalesce(text, F.lit("")), r"\P{Alpha}+", " ")
    )
    return F.array_remove(F.split(normalized, " "), "")


def split_on_spaces(text: Column | str) -> Column:
    """Split on single spaces, preserving case, punctuation and empty tokens."""
    return F.split(text, " ")


def remove_non_ascii(text: Column | str) -> Column:
    """Remove all non-ASCII characters from the text."""
    text = F.col(text) if isinstance(text, str) else text
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, text).otherwise(
        F.regexp_replace(text, r"[^\x00-\x7F]+", "")
    )


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only Unicode whitespace."""
    return ~F.regexp_like(text, F.lit(r"\P{IsWhite_Space}"))


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``."""
    return F.regexp_like(text, F.lit(anchor_pattern(pattern)))


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex at both ends and enable DOTALL, so ``.`` also matches line separators."""
    return rf"(?s)\A(?:{pattern})\z"


def extract_field(text: Column | str, separator: str, index: int) -> Column:
    """Split on a literal separator and return the zero-based field ``index``, or null if absent."""
    return F.get(F.split(text, rf"\Q{separator}\E", index + 2), index)


def is_number(text: Column | str) -> Column:
    """Check whether the text is a plain decimal number, ignoring leading and trailing spaces."""
    return matches(text, r" *-?\d+(?:[.]\d+)? *")


def relative_frequencies(tokens: Column | str) -> Column:
    """Map each distinct token, in ascending order, to its relative frequency in the array.

    Counts are computed as run lengths in the sorted array, which is efficient for long texts.
    """

    def build_frequency_map(sorted_tokens: Column) -> Column:
        def get_run_end(token: Column, idx: Column) -> Column:
            return F.when(~token.eqNullSafe(F.get(sorted_tokens, idx + 1)), idx + 1)

        def build_entries(run_ends: Column) -> Column:
            def build_entry(run_end: Column, run_idx: Column) -> Column:
                count = run_end - F.coalesce(F.get(run_ends, run_idx - 1), F.lit(0))
                return F.struct(
                    F.element_at(sorted_tokens, run_end), count / F.size(sorted_tokens)
                )

            return F.transform(run_ends, build_entry)

        run_ends = F.array_compact(F.transform(sorted_tokens, get_run_end))
        return F.map_from_entries(evaluate_once(run_ends, build_entries))

    return evaluate_once(F.sort_array(tokens), build_frequency_map)
