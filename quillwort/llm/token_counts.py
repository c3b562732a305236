"""Exact token counts for every prefix of a text, used for truncation and token budgets.

The tokens of a prefix are not a prefix of the text's tokens, so truncating at the n-th token and
re-encoding may give more or fewer than n. Dynamic programming derives the last token of each
prefix from those of shorter prefixes, which gives all counts in one pass. Once the counts are
stored, truncation and budget checks are simple array lookups.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quillwort.llm.byte_level_model import ByteLevelModel, is_byte_level
from quillwort.llm.columns import text_or_empty
from quillwort.llm.piece_model import SPACE_MARKER, PieceModel
from quillwort.llm.text_batches import (
    broadcast_model,
    make_arrow_udf,
    flat_map_words,
    start_offsets,
)
from quillwort.llm.word_end_model import WordEndModel
from quillwort.plans.batches import to_list_array


def with_prefix_tokens(docs_df: DataFrame, path: str) -> DataFrame:
    """Add ``prefix_tokens``, whose element n is the token count of the text's first n code points.

    ``path`` is a SentencePiece ``.model`` (:class:`PieceModel`) or the ``.json`` of an end-of-word
    (:class:`WordEndModel`) or byte-level (:class:`ByteLevelModel`) tokenizer. The broadcast size
    scales with the vocabulary. Counts match the tokenizer's library, excluding BOS and EOS tokens.
    Null or empty text gives ``[0]``. Rows are processed independently, without a shuffle.
    """
    if is_byte_level(path):
        model = broadcast_model(docs_df.sparkSession, ByteLevelModel(path))
        count_udf = make_arrow_udf(
            lambda texts: model.value.count_prefixes(texts), "array<int>"
        )
        return docs_df.withColumn("prefix_tokens", count_udf(text_or_empty()))
    text = text_or_empty()
    model_cls = PieceModel if path.endswith(".model") else WordEndModel
    model = broadcast_model(docs_df.sparkSession, model_cls(path))
    if model_cls is PieceModel:
        text = F.replace(text, F.lit(SPACE_MARKER), F.lit(" "))
    count_udf = make_arrow_udf(
        lambda texts: count_prefixes(model.value, texts), "array<int>"
    )
    return docs_df.withColumn("prefix_tokens", count_udf(F.concat(F.lit(" "), text)))


def total_tokens(prefix_tokens: Column) -> Column:
    """Return the token count of the full text."""
    return F.element_at(prefix_tokens, -1).cast("long")


def tokens_in_prefix(prefix_tokens: Column, n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` code points, clamped to the text length."""
    index = F.least(F.greatest(F.lit(n_chars), F.lit(0)), F.size(prefix_tokens) - 1)
    return F.get(prefix_tokens, index.cast("int")).cast("long")


def chars_within_budget(prefix_tokens: Column, budget: Column | int) -> Column:
    """Return the length of the longest prefix within ``budget`` tokens; 0 for a negative budget.

    The count can decrease when a character completes a long token, so the search runs backwards.
    """
    budget, size = F.greatest(F.lit(budget), F.lit(0)), F.size(prefix_tokens)
    fits_reversed = F.reverse(F.transform(prefix_tokens, lambda count: count <= budget))
    full_length = F.when(total_tokens(prefix_tokens) <= budget, size - 1)
    return full_length.otherwise(size - F.array_position(fits_reversed, True))


def truncate_to_budget(
    text: Column, prefix_tokens: Column, budget: Column | int
) -> Column:
    """Truncate the text to its longest prefix that encodes to at most ``budget`` tokens."""
    return F.left(text, chars_within_budget(prefix_tokens, budget).cast("int"))


def count_prefixes(
    model: PieceModel | WordEndModel, texts: pa.Array
) -> Iterator[pa.ListArray]:
    """Yield prefix token counts. Each text needs a prepended space to represent the empty prefix."""

    def compute_deltas(words: pa.Array) -> pa.ListArray:
        counts = model.prefix_counts(words)
        lengths = pc.utf8_length(words).to_numpy()
        deltas = np.diff(counts, prepend=np.int32(0))
        word_starts = start_offsets(lengths)
        deltas[word_starts] = counts[word_starts]
        return to_list_array(deltas, lengths)

    for delta_lists in flat_map_words(texts, model.spaces, compute_deltas):
        counts, text_starts = (
            delta_lists.values.to_numpy().copy(),
            delta_lists.offsets.to_numpy()[:-1],
        )
        counts[text_starts[1:]] -= np.add.reduceat(counts, text_starts, dtype=np.int32)[
            :-1
        ]
        np.cumsum(counts, out=counts)
        counts[text_starts] = 0
        yield pa.ListArray.from_arrays(delta_lists.offsets, counts)
