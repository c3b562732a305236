"""Load a SentencePiece model as a lattice vocabulary. ``sentencepiece`` only reads the model file."""

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from quillwort.llm.lattice import (
    Merges,
    BestPaths,
    Vocabulary,
    code_points,
    expand_nodes,
)
from quillwort.llm.text_batches import (
    SLICE_BYTES,
    flat_map_words,
    concatenated_bytes,
    slices_by_size,
    start_offsets,
)
from quillwort.plans.batches import get_list_lengths, to_list_array

SPACE_MARKER = "▁"


class PieceModel:
    """A lossless SentencePiece BPE or unigram model, as used by current language models.

    The model must add a dummy prefix space, apply no other normalization, use byte fallback for
    unknown characters, and have no pieces that span words. Other models raise ``ValueError``.
    """

    spaces = b" "

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        all_ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        self.piece_ids = {
            model.id_to_piece(piece).replace(SPACE_MARKER, " "): piece
            for piece in all_ids
            if not any(is_special(piece) for is_special in special_checks)
        }
        self._byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        if not all(map(model.is_byte, self._byte_ids)) or any(
            " " in text.lstrip(" ") or not self.piece_ids.keys() >= set(text)
            for text in self.piece_ids
        ):
            raise ValueError(
                f"{path} lacks byte fallback, or has pieces that span words"
            )

        piece_symbols = {piece: [piece] for piece in self._byte_ids}
        piece_symbols |= {
            p: [self.piece_ids[c] for c in text] for text, p in self.piece_ids.items()
        }
        self.piece_chars = np.array(
            [len(piece_symbols.get(piece, ())) for piece in all_ids]
        )
        scores = np.array([model.get_score(piece) for piece in all_ids])
        merges = None if _is_unigram(model) else self._merges(scores)
        self.vocabulary = Vocabulary(piece_symbols, scores, merges)

        surfaces = {piece: text.encode() for text, piece in self.piece_ids.items()}
        surfaces |= {piece: bytes([byte]) for byte, piece in enumerate(self._byte_ids)}
        self._surfaces = pa.array(
            [surfaces.get(p) or model.decode([p]).encode() for p in all_ids]
        )
        self._unknown = model.unk_id()
        sample_text = " Two  ｗords\t\n"
        if model.normalize(sample_text) != f" {sample_text}".replace(" ", SPACE_MARKER):
            raise ValueError(f"{path} normalizes text, or puts no space before it")

    def symbols(self, char: str) -> list[int]:
        """Return the character's piece id, falling back to the ids of its UTF-8 bytes."""
        if char in self.piece_ids:
            return [self.piece_ids[char]]
        return [self._byte_ids[byte] for byte in char.encode()]

    def solve(
        self, texts: pa.Array, roots: np.ndarray | None = None
    ) -> tuple[BestPaths, pa.ListArray]:
        """Return the best paths and each text's lattice nodes for prefixes of 0, 1, 2... characters."""
        lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        codes, unique_chars = pd.factorize(
            code_points(concatenated_bytes(texts).tobytes().decode())
        )
        char_symbols = pa.array(
            [*(self.symbols(chr(cp)) for cp in unique_chars), [self.vocabulary.start]]
        )
        codes = np.insert(codes, start_offsets(lengths), len(unique_chars))
        starts = start_offsets(lengths + 1)
        parent = np.arange(-1, len(codes) - 1)
        parent[starts] = starts
        parent, symbol, nodes = expand_nodes(parent, char_symbols.take(codes))
        if roots is not None:
            symbol[nodes[starts]] = roots
        return self.vocabulary.best_paths(parent, symbol), to_list_array(
            nodes, lengths + 1
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Tokenize texts that start and end on piece boundaries and contain no ``SPACE_MARKER``."""

        def encode_words(words: pa.Array) -> pa.ListArray:
            paths, nodes = self.solve(words)
            return paths.backtrace(
                nodes.values.to_numpy()[nodes.offsets.to_numpy()[1:] - 1]
            )

        return flat_map_words(texts, self.spaces, encode_words)

    def prefix_counts(self, words: pa.Array) -> np.ndarray:
        """Return the piece count of every non-empty prefix of each word, as one flat array."""
        paths, nodes = self.solve(words)
        return paths.counts()[
            np.delete(nodes.values.to_numpy(), nodes.offsets.to_numpy()[:-1])
        ]

    def decode(self, id_lists: pa.ListArray) -> Iterator[pa.Array]:
        """Decode lists of piece ids to text in consecutive chunks, keeping the leading space."""
        for chunk in slices_by_size(get_list_lengths(id_lists), SLICE_BYTES // 4):
            ids = id_lists[chunk].flatten().fill_null(-1).to_numpy()
            ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
            surfaces = to_list_array(
                self._surfaces.take(ids), get_list_lengths(id_lists[chunk])
            )
            joined = pc.binary_join(surfaces, b"")
            try:
                texts = joined.cast(pa.string())
            except pa.ArrowInvalid:
                escaped = (
                    text.decode(errors="surrogateescape") for text in joined.to_pylist()
                )
                texts = pa.array(
                    [re.sub(r"[\udc80-\udcff]", "�", text) for text in escaped]
                )
            yield texts

    def _merges(self, scores: np.ndarray) -> Merges:
        """Build BPE merge rules from piece pairs that concatenate to a piece, highest score first."""
        ids = self.piece_ids
        return {
            (ids[text[:split]], ids[text[split:]]): (-float(scores[piece]), piece)
            for text, piece in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }


def _is_unigram(model: "sentencepiece.SentencePieceProcessor") -> bool:
    """Detect a unigram model by trying n-best encoding, which only unigram models support."""
    try:
        return bool(model.nbest_encode_as_ids("a", 2))
    except RuntimeError:
        return False
