"""Count tokens for each prefix of a long run of combining marks, without copying the run each time.

Normalization sorts a run's marks by combining class, so a new mark is inserted at the end of its
class, which can be anywhere in the run. However, tokens are counted independently on either side of
a *break*, a byte pair that occurs in no token. Marks between two breaks within one class can
therefore never tokenize differently, and are dropped from the short text used to measure the next
mark's effect on the count.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Set

import numpy as np
import tokenizers

# Shorter runs are cheap enough to re-tokenize in full after every mark.
MIN_RUN = 8
# Number of leading marks in a class that may still compose with the base character.
COMPOSABLE_MARKS = 4
# Enough context before a run to include its base character or a whole special token.
LEAD_CHARS = 64

# Marks of the highest and lowest combining class. NFD swaps them unless a starter separates them.
_PROBE_TEMPLATE = "\u0345{}\u0334"


class MarkRunCounter:
    """Counts tokens with a ``tokenizer`` whose tokens contain only the given ``byte_pairs``."""

    def __init__(self, tokenizer: tokenizers.Tokenizer, byte_pairs: Set[bytes]):
        self._serialized = tokenizer.to_str()
        self._joined = byte_pairs
        self._library = None

    def steps(
        self, text: str, distinct_chars: str, word_starts: np.ndarray
    ) -> Iterator[tuple[int, list]]:
        """Yield each long run's end offset and the change in its word's token count per mark.

        ``distinct_chars`` holds the distinct characters of ``text``.
        """
        marks = re.escape("".join(filter(is_reordered, distinct_chars)))
        context = ""
        prev_end = 0
        for run in re.finditer(f"[{marks}]{{{MIN_RUN},}}", text) if marks else ():
            word_start = word_starts[
                np.searchsorted(word_starts, run.start(), "right") - 1
            ]
            context = (
                context * bool(prev_end > word_start)
                + text[max(prev_end, word_start) : run.start()]
            )
            (deltas, context), prev_end = self._follow(context, run[0]), run.end()
            yield run.end(), deltas

    def _follow(self, context: str, run: str) -> tuple[list[int], str]:
        """Return the run's token count deltas and a new context equivalent to ``context + run``."""
        by_class = defaultdict(str)
        deltas = []
        count = self._count(context)
        has_break = False
        for mark in run:
            for part in _normalize_nfd(mark):
                by_class[combining_class := unicodedata.combining(part)] += part
            deltas.append(self._count(context + "".join(by_class.values())) - count)
            count += deltas[-1]
            if (trimmed := self._without_middle(by_class[combining_class])) != by_class[
                combining_class
            ]:
                by_class[combining_class], has_break = trimmed, True
                count = self._count(context + "".join(by_class.values()))
        return deltas, (context[-LEAD_CHARS:] if has_break else context) + "".join(
            by_class.values()
        )

    def _without_middle(self, marks: str) -> str:
        for cut in range(COMPOSABLE_MARKS, len(marks) - MIN_RUN // 2):
            boundary_pairs = (
                marks[cut - 1 : cut + 1],
                marks[-2:],
                marks[cut - 1] + marks[-1],
            )
            if not any(
                a.encode()[-1:] + b.encode()[:1] in self._joined
                for a, b in boundary_pairs
            ):
                return marks[:cut] + marks[-1]
        return marks

    def _count(self, text: str) -> int:
        self._library = self._library or tokenizers.Tokenizer.from_str(self._serialized)
        return len(self._library.encode(text, add_special_tokens=False))


def is_reordered(char: str) -> bool:
    """Return whether normalization reorders the character, using the tokenizer's Unicode tables."""
    if char < "\u0300":
        return False
    probe = _PROBE_TEMPLATE.format(_normalize_nfd(char)[0])
    return _normalize_nfd(probe) != probe


def _normalize_nfd(text: str) -> str:
    return tokenizers.normalizers.NFD().normalize_str(text)
