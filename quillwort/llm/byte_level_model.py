"""Token counts for every prefix of a text under a byte-level BPE tokenizer.

These tokenizers preserve whitespace, and truncating a text can change how earlier characters are
tokenized: the last character of a whitespace run is split off only when more text follows, ``'r``
is split while ``'re`` is not, and a partial special token is ordinary text. Each such prefix is a
separate branch in the prefix forest that the lattice tokenizes.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from quillwort.llm.lattice import Vocabulary, code_points, expand_nodes, path_sums
from quillwort.llm.text_batches import flat_map_words, concatenated_bytes, start_offsets
from quillwort.llm.word_end_model import CONTRACTIONS, byte_alphabet
from quillwort.plans.batches import get_list_lengths, flatten_lists, to_list_array

# Character classes. _EDGE marks a word start or the end of a special token; merges never cross it.
_LETTER, _NUMBER, _OTHER, _SPACE, _EDGE = range(5)
_MAX_WHITESPACE_CODE_POINT = 0x3000


def is_byte_level(path: str) -> bool:
    """Return whether the file is a ``tokenizers`` JSON with only a ByteLevel pre-tokenizer."""
    pre_tokenizer = path.endswith(".json") and json.loads(Path(path).read_bytes()).get(
        "pre_tokenizer"
    )
    return bool(pre_tokenizer) and pre_tokenizer["type"] == "ByteLevel"


class ByteLevelModel:
    """A byte-level BPE tokenizer loaded from JSON. Options that alter text raise ``ValueError``."""

    def __init__(self, path: str):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        if not _is_supported(config):
            raise ValueError(f"{path} is not a plain byte-level byte-pair tokenizer")
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = sorted(
            (t["content"] for t in config["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._contractions = {
            text: len(tokenizer.model.tokenize(text)) for text in CONTRACTIONS
        }

        whitespace = [
            c
            for c in map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))
            if self._kind(c) == _SPACE
        ]
        self._spaces = "".join(filter(str.isascii, whitespace)).encode()
        # A whitespace run must stay within one word, even after a multi-byte whitespace character.
        self._binding = bytes(
            {char.encode()[-1] for char in whitespace if not char.isascii()}
        )

        token_ids = config["model"]["vocab"]
        self._symbols = [token_ids[char] for char in byte_alphabet()]
        merges = {
            (token_ids[left], token_ids[right]): (rank, token_ids[left + right])
            for rank, (left, right) in enumerate(config["model"]["merges"])
        }
        tokens = [*byte_alphabet(), *map("".join, config["model"]["merges"])]
        token_symbols = {
            token_ids[token]: tuple(map(token_ids.get, token)) for token in tokens
        }
        self._vocabulary = Vocabulary(
            token_symbols, np.zeros(max(token_ids.values()) + 1), merges
        )

    def count_prefixes(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield each text's prefix token counts, empty prefix first, in consecutive batches."""
        for deltas in flat_map_words(
            texts, self._spaces, self._word_steps, self._binding
        ):
            lengths = get_list_lengths(deltas)
            counts = np.cumsum(
                np.insert(flatten_lists(deltas), start_offsets(lengths), 0)
            )
            counts -= np.repeat(counts[start_offsets(lengths + 1)], lengths + 1)
            yield to_list_array(counts.astype(np.int32), lengths + 1)

    def _word_steps(self, words: pa.Array) -> pa.ListArray:
        """Return the token count deltas between consecutive prefixes of each word."""
        lengths = pc.utf8_length(words).to_numpy()
        # Prepend a space to each word as a placeholder for its empty prefix.
        text = (
            concatenated_bytes(pc.utf8_replace_slice(words, 0, 0, " "))
            .tobytes()
            .decode()
        )
        codes, unique_points = pd.factorize(code_points(text))
        char_class = np.array(
            [self._kind(chr(point)) for point in unique_points], np.int8
        )[codes]
        parent = np.arange(-1, len(text) - 1)
        word_starts = start_offsets(lengths + 1)
        parent[word_starts], char_class[word_starts] = 0, _EDGE
        for match in self._special.finditer(text):
            parent[match.end() - 1], char_class[match.end() - 1] = (
                match.start() - 1,
                _EDGE,
            )

        # Reparent text after whitespace to a copy of the last whitespace node, starting a pre-token.
        after_space = np.flatnonzero(
            (char_class[parent] == _SPACE) & (char_class < _SPACE)
        )
        last_space = parent[after_space]
        parent[after_space] = len(text) + np.arange(len(after_space))
        parent = np.append(parent, parent[last_space])
        codes = np.append(codes, codes[last_space])
        char_class = np.append(
            char_class,
            np.where(
                unique_points[codes[last_space]] == ord(" "),
                char_class[after_space],
                _SPACE,
            ),
        )
        starts_pretoken = (char_class != char_class[parent]) | (char_class == _EDGE)
        starts_pretoken[len(text) :] = True

        node_deltas = self._steps(parent, starts_pretoken, codes, unique_points)
        node_deltas[char_class == _EDGE], node_deltas[word_starts] = 1, 0
        prefix_deltas = np.diff(
            path_sums(parent, node_deltas)[: len(text)], prepend=np.int32(0)
        )
        return to_list_array(np.delete(prefix_deltas, word_starts), lengths)

    def _steps(
        self,
        parent: np.ndarray,
        starts_pretoken: np.ndarray,
        codes: np.ndarray,
        unique_points: np.ndarray,
    ) -> np.ndarray:
        """Return the token count delta per node ``unique_points[codes]`` of a forest rooted at 0."""
        chars = unique_points[codes]
        is_contraction = np.zeros(len(chars), bool)
        contraction_deltas = np.zeros(len(chars), np.int32)
        for contraction, n_tokens in self._contractions.items():
            is_match = starts_pretoken & (chars == ord("'"))
            for letter in contraction[1:]:
                is_match = is_match[parent] & (chars == ord(letter))
            is_contraction[is_match], contraction_deltas[is_match] = True, n_tokens - (
                len(contraction) - 1
            )

        pretoken_parent = np.where(starts_pretoken | is_contraction[parent], 0, parent)
        encoded = pa.array(
            [[self._symbols[byte] for byte in chr(p).encode()] for p in unique_points]
        )
        byte_parent, byte_symbols, char_ends = expand_nodes(
            pretoken_parent, encoded.take(codes)
        )
        byte_symbols[0] = self._vocabulary.start
        token_counts = self._vocabulary.best_paths(byte_parent, byte_symbols).counts()[
            char_ends
        ]
        return np.where(
            is_contraction,
            contraction_deltas,
            token_counts - token_counts[pretoken_parent],
        )

    def _kind(self, char: str) -> int:
        """Classify ``char`` with the pre-tokenizer, whose Unicode tables may differ from Python's."""
        for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
            if len(self._splitter.pre_tokenize_str(example + char)) == 1:
                return char_class
        return _SPACE


def _is_supported(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (model["type"], config["normalizer"]) == ("BPE", None)
        and (pre_tokenizer.get("use_regex"), pre_tokenizer.get("add_prefix_space"))
        == (True, False)
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and not any(
            re.search(r"[\s']", token["content"]) for token in config["added_tokens"]
        )
    )
