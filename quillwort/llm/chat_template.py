"""Format and parse conversation turns with the ChatML template.

A turn is ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``. In the text, every ``<|`` is escaped as ``<\\|``,
and a sequence that already contains backslashes gets one more. This keeps special tokens out of the
text, leaves everything else unchanged, and is reversible. Roles are percent-encoded.
"""

import re
from typing import NamedTuple
from urllib.parse import unquote_plus

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
# The two markers and the trailing newline count as one token each.
MARKER_TOKENS = 3


class Turn(NamedTuple):
    """An unformatted conversation turn."""

    role: str
    text: str


def format_turn_body(role: Column, text: Column) -> Column:
    """Return the encoded role and escaped text that go between a turn's markers."""
    escaped = F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")
    return F.concat(F.url_encode(role), F.lit("\n"), escaped)


def unescape(text: str) -> str:
    """Reverse the escaping to restore a turn's original text."""
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_turns(formatted: str) -> list[Turn]:
    """Parse ChatML-formatted text into turns."""
    bodies = (turn.removeprefix(TURN_START) for turn in formatted.split(TURN_END)[:-1])
    parts = (body.split("\n", 1) for body in bodies)
    return [Turn(unquote_plus(role), unescape(text)) for role, text in parts]
