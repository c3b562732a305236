"""SentencePiece encoding using a max-plus parallel scan, and decoding.

A text is split into chunks at fixed offsets, regardless of word boundaries. The *state* at a chunk
boundary is the piece covering the preceding character and how far it extends past the boundary.
Encoding has three steps:

1. Compute a transfer matrix for each chunk independently: the best path weight from each entry
   state to each exit state.
2. Multiply each text's matrices pairwise in the max-plus semiring. A down-sweep of that reduction
   tree determines the state at every boundary.
3. Backtrack through each chunk independently to recover the pieces between its two states.

A single-chunk text has no boundaries, so it needs only the last step and is never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.llm.columns import packed, text_or_empty, unpack_columns
from quillwort.llm.piece_model import SPACE_MARKER, PieceModel
from quillwort.llm.text_batches import (
    WORD_SLICE_BYTES,
    broadcast_model,
    make_arrow_udf,
    map_text_slices,
    slices_by_size,
)
from quillwort.plans.scratch import ScratchSpace
from quillwort.plans.skew import lookup_join, wide_lookup_join

# A state is ``piece * _STATE_RADIX + characters past the boundary``. Both text ends have state 0.
_STATE_RADIX = 1024
_END_STATE = 0

_CHUNK_SCHEMA = "digest string, chunk_no long, lead long, size long, text string"
_MATRIX_TYPE = pa.list_(
    pa.struct({"entry": pa.int64(), "exit": pa.int64(), "weight": pa.float64()})
)
_MATRIX_SCHEMA = "digest string, chunk_no long, matrix array<struct<entry: long, exit: long, weight: double>>"
_ROUND_TRIP_SCHEMA = "struct<ids: array<int>, round_trip: boolean>"
_BOUNDARY_SCHEMA = "digest string, chunk_no long, skip long, extra long"

TransferMatrix = dict[tuple[int, int], float]


class SentencePieceCodec:
    """Encodes and decodes columns with the model at ``path``, matching the SentencePiece library.

    The model is broadcast; its size is bounded by its vocabulary. See :class:`PieceModel` for the
    supported model types. Unigram models may break score ties differently from the library.
    """

    def __init__(self, spark: SparkSession, path: str, chunk_chars: int = 1 << 15):
        model = PieceModel(path)
        self._margin = int(model.piece_chars.max())
        self._chunk_chars = chunk_chars
        if chunk_chars < self._margin:
            raise ValueError(
                f"a chunk must hold the longest piece, of {self._margin} characters"
            )
        self._model = broadcast_model(spark, model)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``ids``, the token ids of ``text``, and ``round_trip``, whether they decode to it.

        No BOS or EOS tokens are added, so null or empty text has no tokens. U+2581 is treated as a
        space. Duplicate multi-chunk texts are encoded only once, as are shorter duplicates that are
        consecutive within a batch, such as those produced by source mixing.
        """
        rows = packed(docs)
        text = text_or_empty("row.text")
        model = self._model
        may_be_long = F.octet_length(text) >= self._chunk_chars
        is_long = may_be_long & (F.length(text) >= self._chunk_chars)
        # Verify in the same UDF: a separate decode UDF would need a second Python worker per task.
        encode_udf = make_arrow_udf(
            lambda texts: _encode_and_verify(model.value, texts), _ROUND_TRIP_SCHEMA
        )
        short_docs = rows.filter(~is_long).select(
            "row", encode_udf(_normalize_spaces(text)).alias("pieces")
        )

        long_docs = rows.filter(is_long).withColumn("digest", F.sha2(text, 256))
        with ScratchSpace(docs.sparkSession) as scratch:
            normalized = long_docs.select(
                "digest", _normalize_spaces(text).alias("text")
            )
            encoded = scratch.keep(self._encode_in_chunks(normalized, scratch))
        round_trip_ok = self.decode(F.col("ids")) == _replace_space_markers(text)
        long_docs = wide_lookup_join(long_docs, encoded, "digest").select(
            "row", "ids", round_trip_ok
        )
        combined = short_docs.select("row", "pieces.*").union(long_docs)
        return unpack_columns(
            combined, ids=F.col("ids"), round_trip=F.col("round_trip")
        )

    def count(self, text: Column) -> Column:
        """Count the tokens in a non-null text, encoding it as a single chunk without a shuffle."""
        return F.size(_make_encode_udf(self._model)(_normalize_spaces(text)))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to text. A null array decodes to an empty string.

        Control pieces are dropped, out-of-vocabulary ids map to the unknown piece, and each invalid
        UTF-8 byte becomes U+FFFD. Decoding is the inverse of encoding, except that U+2581, the
        model's space marker, decodes to a space.
        """
        model = self._model
        decode_udf = make_arrow_udf(
            lambda id_lists: model.value.decode(id_lists), "string"
        )
        return F.regexp_replace(
            decode_udf(F.coalesce(ids, F.array().cast("array<int>"))), r"\A ", ""
        )

    def _encode_in_chunks(self, texts: DataFrame, scratch: ScratchSpace) -> DataFrame:
        model = self._model
        split_chunks = partial(_split_into_chunks, self._chunk_chars, self._margin)
        key_cols = ["digest", "chunk_no"]
        chunks = scratch.store(
            map_text_slices(texts, split_chunks, _CHUNK_SCHEMA).dropDuplicates(key_cols)
        )
        matrices = map_text_slices(
            chunks,
            lambda batch: _compute_transfer_matrices(model.value, batch),
            _MATRIX_SCHEMA,
        )
        by_text = matrices.groupBy("digest").agg(
            _collect_in_chunk_order("matrix").alias("matrices")
        )
        boundaries = by_text.mapInArrow(
            lambda batches: map(_scan, batches), _BOUNDARY_SCHEMA
        )
        aligned_text = F.expr(
            "substring(text, int(1 + lead + skip), int(size - skip + extra))"
        )
        # Materialize the boundaries so their size is known, which may avoid reshuffling the chunks.
        join_key = F.struct(*key_cols).alias("place")
        boundaries = scratch.store(boundaries.select(join_key, "skip", "extra"))
        joined = lookup_join(chunks.select("*", join_key), boundaries, "place")
        encoded = joined.select(
            *key_cols, _make_encode_udf(model)(aligned_text).alias("ids")
        )
        return encoded.groupBy("digest").agg(
            F.flatten(_collect_in_chunk_order("ids")).alias("ids")
        )


def best_boundary_states(matrices: Sequence[TransferMatrix]) -> list[int]:
    """Return the best path's state at the start of each chunk and at the end of the last one."""
    if len(matrices) == 1:
        return [_END_STATE, _END_STATE]
    products, backpointer_tables = zip(
        *map(max_plus_product, matrices[::2], matrices[1::2])
    )
    outer_states = best_boundary_states([*products, *matrices[2 * len(products) :]])
    states = []
    for backpointers, entry, end in zip(
        backpointer_tables, outer_states, outer_states[1:]
    ):
        states += [entry, backpointers[entry, end]]
    return states + outer_states[len(products) :]


def max_plus_product(
    left: TransferMatrix, right: TransferMatrix
) -> tuple[TransferMatrix, dict[tuple[int, int], int]]:
    """Return the max-plus product of two sparse matrices and each cell's best intermediate state."""
    transitions = defaultdict(list)
    for (middle, end), right_weight in right.items():
        transitions[middle].append((end, right_weight))
    product, backpointers = {}, {}
    for (entry, middle), left_weight in left.items():
        for end, right_weight in transitions[middle]:
            if left_weight + right_weight > product.get((entry, end), -math.inf):
                product[entry, end], backpointers[entry, end] = (
                    left_weight + right_weight,
                    middle,
                )
    return product, backpointers


def _normalize_spaces(text: Column) -> Column:
    """Add the model's dummy prefix to non-empty text and replace space markers with spaces."""
    return F.when(text == "", "").otherwise(
        F.concat(F.lit(" "), _replace_space_markers(text))
    )


def _replace_space_markers(text: Column) -> Column:
    return F.replace(text, F.lit(SPACE_MARKER), F.lit(" "))


def _encode_and_verify(model: PieceModel, texts: pa.Array) -> Iterator[pa.StructArray]:
    runs = pc.run_end_encode(texts)
    texts = runs.values
    run_lengths = np.diff(runs.run_ends, prepend=0)
    for ids in model.encode(texts):
        round_trip_ok = pc.equal(
            pa.concat_arrays(list(model.decode(ids))), texts[: len(ids)]
        )
        results = pa.StructArray.from_arrays(
            [ids, round_trip_ok], ["ids", "round_trip"]
        )
        yield results.take(np.arange(len(ids)).repeat(run_lengths[: len(ids)]))
        texts = texts[len(ids) :]
        run_lengths = run_lengths[len(ids) :]


def _make_encode_udf(model: Broadcast) -> Callable[[Column], Column]:
    return make_arrow_udf(lambda texts: model.value.encode(texts), "array<int>")


def _collect_in_chunk_order(col_name: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("chunk_no", col_name)))[col_name]


def _split_into_chunks(
    chunk_chars: int, margin: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Split texts into chunks of ``size`` characters, overlapping by up to ``margin`` per side.

    ``lead`` is the length of the overlap before the chunk.
    """
    chunks = [
        {
            "digest": digest,
            "chunk_no": chunk_no,
            "lead": min(start, margin),
            "size": min(chunk_chars, len(text) - start),
            "text": text[max(start - margin, 0) : start + chunk_chars + margin],
        }
        for digest, text in zip(batch["digest"].to_pylist(), batch["text"].to_pylist())
        for chunk_no, start in enumerate(range(0, len(text), chunk_chars))
    ]
    return pa.RecordBatch.from_pylist(chunks)


def _compute_transfer_matrices(
    model: PieceModel, batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute the finite cells of each chunk's matrix, solving the lattice once per entry state."""
    runs = []
    matrices = [[] for _ in range(batch.num_rows)]
    for chunk, matrix in zip(batch.to_pylist(), matrices):
        left_margin = chunk["lead"]
        right_margin = len(chunk["text"]) - chunk["lead"] - chunk["size"]
        text = _strip_inner_words(
            chunk["text"], left_margin, left_margin + chunk["size"]
        )
        for entry in (
            _entry_states(model, text, left_margin) if left_margin else [_END_STATE]
        ):
            root = ~(entry // _STATE_RADIX) if left_margin else model.vocabulary.start
            runs.append(
                (
                    text[left_margin + entry % _STATE_RADIX :],
                    root,
                    entry,
                    right_margin,
                    matrix,
                )
            )

    for part in slices_by_size(
        np.array([len(run[0]) for run in runs]), WORD_SLICE_BYTES
    ):
        texts, roots, *rest = zip(*runs[part])
        paths, nodes = model.solve(pa.array(texts), np.array(roots))
        for run_nodes, entry, right_margin, matrix in zip(nodes, *rest):
            for overhang, node in enumerate(
                run_nodes.values[-right_margin - 1 :].to_pylist()
            ):
                piece = int(paths.piece[node])
                weight = float(paths.weight[node])
                if weight > -math.inf and (
                    not right_margin or model.piece_chars[piece] > overhang
                ):
                    matrix.append(
                        (
                            entry,
                            (
                                piece * _STATE_RADIX + overhang
                                if right_margin
                                else _END_STATE
                            ),
                            weight,
                        )
                    )
    return batch.select(["digest", "chunk_no"]).append_column(
        "matrix", pa.array(matrices, _MATRIX_TYPE)
    )


def _strip_inner_words(text: str, start: int, stop: int) -> str:
    """Remove the complete words between ``start`` and ``stop``.

    Every path passes through each word start, so these words only add a constant to the matrix.
    """
    inner = re.compile(r"(?s)(?<=[^ ]) .*[^ ](?= )").search(text, start, stop)
    return text[: inner.start()] + text[inner.end() :] if inner else text


def _entry_states(model: PieceModel, text: str, boundary: int) -> list[int]:
    """Return the states of all pieces that could cover the character before ``boundary``."""
    states = {model.symbols(text[boundary - 1])[-1] * _STATE_RADIX}
    for start in range(boundary):
        for end in range(boundary, min(start + boundary, len(text)) + 1):
            if text[start:end] in model.piece_ids:
                states.add(
                    model.piece_ids[text[start:end]] * _STATE_RADIX + end - boundary
                )
    return sorted(states)


def _scan(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the offsets that align each chunk with the piece boundaries of the best path.

    ``skip`` leading characters belong to the previous chunk, and ``extra`` are taken from the next.
    """
    boundaries = []
    for row in batch.to_pylist():
        matrices = [
            {(c["entry"], c["exit"]): c["weight"] for c in m} for m in row["matrices"]
        ]
        overhangs = [state % _STATE_RADIX for state in best_boundary_states(matrices)]
        for chunk_no, (skip, extra) in enumerate(zip(overhangs, overhangs[1:])):
            boundaries.append(
                dict(digest=row["digest"], chunk_no=chunk_no, skip=skip, extra=extra)
            )
    return pa.RecordBatch.from_pylist(boundaries)
