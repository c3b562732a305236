"""Prefix token counts for byte-pair encoding (BPE) tokenizers with an end-of-word suffix.

Truncating a text can change how the preceding characters are tokenized: a combining mark alters its
base letter, ``'r`` is split while ``'re`` is not, a partial special token is ordinary text, and the
last piece gains the end-of-word suffix. Each such prefix is a branch in the prefix forest that the
lattice solves, except within long runs of combining marks, which :mod:`mark_runs` handles instead.
"""

import json
import re
import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from quillwort.llm.lattice import Vocabulary, code_points, expand_nodes, path_sums
from quillwort.llm.mark_runs import MarkRunCounter, is_reordered
from quillwort.llm.text_batches import concatenated_bytes, start_offsets

# Configuration of the supported tokenizer family, as it appears in the tokenizer JSON files.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SPLIT_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])
NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
# Placeholder for special tokens: a lone digit is also one token that never merges with neighbours.
_SINGLE_TOKEN_TEXT = " 0 "


class WordEndModel:
    """A prefix token counter for a ``tokenizers`` JSON file; raises ``ValueError`` if unsupported."""

    spaces = b" \n"

    def __init__(self, path: str):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        config = json.loads(tokenizer.to_str())
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair tokenizer with word ends"
            )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._specials = sorted(
            (t["content"] for t in config["added_tokens"]), key=len
        )[::-1]
        self._contractions = {
            text: len(tokenizer.model.tokenize(text)) for text in CONTRACTIONS
        }

        vocab = config["model"]["vocab"]
        suffix = config["model"]["end_of_word_suffix"]
        self._inner = [vocab[char] for char in byte_alphabet()]
        self._as_last = np.zeros(max(vocab.values()) + 1, np.int64)
        self._as_last[self._inner] = [vocab[char + suffix] for char in byte_alphabet()]
        merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(config["model"]["merges"])
        }
        token_symbols = {
            byte: (byte,) for byte in self._inner + self._as_last[self._inner].tolist()
        }
        for (left, right), (_, merged) in merges.items():
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        self._vocabulary = Vocabulary(
            token_symbols, np.zeros(len(self._as_last)), merges
        )
        symbol_to_byte = {
            s: i % 256
            for i, s in enumerate([*self._inner, *self._as_last[self._inner]])
        }
        pairs = {
            pair for symbols in token_symbols.values() for pair in pairwise(symbols)
        }
        self._mark_runs = MarkRunCounter(
            tokenizer, {bytes(map(symbol_to_byte.get, pair)) for pair in pairs}
        )

    def prefix_counts(self, words: pa.Array) -> np.ndarray:
        """Count the tokens in each non-empty prefix of each word. Words must start with whitespace."""
        text = concatenated_bytes(words).tobytes().decode()
        codes, unique_points = pd.factorize(code_points(text))
        normalized = [
            self._normalizer.normalize_str(chr(point)) for point in unique_points
        ]
        parent = np.arange(-1, len(text) - 1)
        word_starts = start_offsets(pc.utf8_length(words).to_numpy())
        parent[word_starts] = 0
        combining_chars = "".join(filter(_may_compose, map(chr, unique_points)))
        run_deltas = dict(self._mark_runs.steps(text, combining_chars, word_starts))
        is_inside_run = np.zeros(len(text), bool)
        for end, deltas in run_deltas.items():
            is_inside_run[end - len(deltas) : end - 1] = True
        for pos, n_replaced, replacement in self._respelled(
            text, combining_chars, is_inside_run
        ):
            parent[pos], codes[pos] = parent[pos - n_replaced + 1], len(normalized)
            normalized.append(replacement)
        normalized_points = pa.array([list(map(ord, form)) for form in normalized])
        parent, char, ends = expand_nodes(parent, normalized_points.take(codes))
        counts = path_sums(parent, self._steps(parent, char))[ends]
        for end, deltas in run_deltas.items():
            counts[end - len(deltas) : end] = (
                counts[end - 1] - sum(deltas) + np.cumsum(deltas)
            )
        return counts

    def _respelled(
        self, text: str, combining_chars: str, is_skipped: np.ndarray
    ) -> Iterator[tuple[int, int, str]]:
        """Yield (position, span length, replacement) for characters that may alter earlier ones."""
        combining_chars = re.escape(combining_chars)
        patterns = [
            *map(re.escape, self._specials),
            *([f"(?s:.)[{combining_chars}]+"] if combining_chars else []),
        ]
        for match in re.finditer("|".join(patterns), text) if patterns else ():
            if match[0] in self._specials:
                yield match.end() - 1, len(match[0]), _SINGLE_TOKEN_TEXT
                continue
            start, previous = match.start(), self._normalizer.normalize_str(match[0][0])
            for pos in (
                pos for pos in range(start + 1, match.end()) if not is_skipped[pos]
            ):
                current = self._normalizer.normalize_str(text[start : pos + 1])
                if not current.startswith(previous) or is_skipped[pos - 1]:
                    yield pos, pos - start + 1, current
                else:
                    yield pos, 1, current[len(previous) :]
                    # A character that is neither reordered nor composed is a normalization boundary.
                    if not is_reordered(text[pos]):
                        start, current = pos, current[len(previous) :]
                previous = current

    def _steps(self, parent: np.ndarray, char: np.ndarray) -> np.ndarray:
        """Return each character's token count delta in a normalized forest rooted at node 0."""
        codes, unique_points = pd.factorize(char)
        char_class = np.array(
            [self._kind(chr(point)) for point in unique_points], np.int8
        )[codes]
        is_word_start = (
            (char_class != char_class[parent])
            | (char_class == _NUMBER)
            | (char_class == _SPACE)
        )
        is_contraction = np.zeros(len(char), bool)
        contraction_deltas = np.zeros(len(char), np.int32)
        for contraction, n_tokens in (
            self._contractions.items() if ord("'") in unique_points else ()
        ):
            is_match = is_word_start & (char == ord("'"))
            for letter in contraction[1:]:
                is_match = is_match[parent] & (char == ord(letter))
            # Each character of an incomplete contraction is a separate token.
            is_contraction[is_match], contraction_deltas[is_match] = True, n_tokens - (
                len(contraction) - 1
            )
        is_word_start |= is_contraction[parent]

        parent_in_word = np.where(is_word_start, 0, parent)
        encoded = pa.array(
            [[self._inner[byte] for byte in chr(p).encode()] for p in unique_points]
        )
        byte_parent, byte_symbol, ends = expand_nodes(
            parent_in_word, encoded.take(codes)
        )
        byte_symbol[0] = self._vocabulary.start
        # Add a sibling leaf for each character's last byte, holding its end-of-word variant.
        all_parents = np.append(byte_parent, byte_parent[ends[1:]])
        all_symbols = np.append(byte_symbol, self._as_last[byte_symbol[ends[1:]]])
        paths = self._vocabulary.best_paths(all_parents, all_symbols)
        token_counts = np.append(np.int32(0), paths.counts()[len(byte_parent) :]) * (
            char_class != _SPACE
        )
        return np.where(
            is_contraction,
            contraction_deltas,
            token_counts - token_counts[parent_in_word],
        )

    def _kind(self, char: str) -> int:
        """Classify ``char`` with the pre-tokenizer, whose Unicode tables may differ from Python's."""
        n_alone, n_after_letter, n_after_punct = (
            len(self._splitter.pre_tokenize_str(prefix + char))
            for prefix in ("", "a", "!")
        )
        if not n_alone:
            return _SPACE
        return (
            _LETTER
            if n_after_letter == 1
            else _OTHER if n_after_punct == 1 else _NUMBER
        )


def _is_supported(config: dict) -> bool:
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (config["normalizer"] or {}).get("normalizers") == NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == PRE_TOKENIZERS
        and bool(model.get("end_of_word_suffix"))
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _may_compose(char: str) -> bool:
    """Check whether NFC may compose ``char`` with the previous one (marks, jamo or unassigned)."""
    is_non_initial_jamo = 0x1160 <= ord(char) <= 0x11FF
    return is_non_initial_jamo or unicodedata.category(char) in ("Mn", "Mc", "Me", "Cn")


def byte_alphabet() -> list[str]:
    """Return the byte-level alphabet: printable bytes map to themselves, the rest to U+0100 and up."""
    remapped = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]
