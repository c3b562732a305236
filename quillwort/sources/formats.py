"""Parsers for one-record-per-line formats. Each takes a DataFrame with a ``line`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillwort.sources.lines import parse_lines_by_regex

# Tagged document patterns by dialect. The capture groups are the id and the text.
DOCUMENT_PATTERNS = {
    "bare": r"<doc id=([^>]+)> (.*)",
    "tabbed": r'<doc id="([^"]+)">\t.{6}(.*?)</doc>.*',
    "linked": r'<doc id="([^"]+)" url=.*?">(.*)',
}

# Single-line FASTA. The capture groups are the source, the description and the bases.
SEQUENCE_RECORD_PATTERN = r">([^>|<]+)\|([^>|<]+)<([^>|<]+)"

# Single-row INSERT statements from a graph dump.
# Possessive quantifiers prevent a stack overflow on long symbols.
NODE_INSERT_PATTERN = (
    r"INSERT INTO nodes\(id, symbol\) VALUES \((\d{1,18}),(NULL|(?:'[^']*+')++)\); *"
)
EDGE_INSERT_PATTERN = (
    r"INSERT INTO edges\(id, refId\) VALUES \((\d{1,18}),(\d{1,18}|NULL)\); *"
)

# Pipe-delimited cipher tables and messages. A letter can be any character, even a space or a pipe.
CIPHER_LINE_PATTERN = r"(.)\|(\d{1,9})"
MESSAGE_LINE_PATTERN = r"(\d{1,9})\|(\d{1,9})"


def parse_documents(lines: DataFrame, dialect: str) -> DataFrame:
    """Parse document lines in the given dialect into ``doc_id`` and ``text``."""
    return parse_lines_by_regex(
        lines, DOCUMENT_PATTERNS[dialect], "doc_id string, text string"
    )


def parse_sequences(lines: DataFrame) -> DataFrame:
    """Parse FASTA records into ``source``, ``description``, ``bases`` and ``seq_id``."""
    records = parse_lines_by_regex(
        lines,
        SEQUENCE_RECORD_PATTERN,
        "source string, description string, bases string",
    )
    return records.withColumn("seq_id", F.substring_index("description", " ", 1))


def parse_nodes(lines: DataFrame) -> DataFrame:
    """Parse node INSERT statements into ``id`` and ``symbol`` without executing them."""
    nodes = parse_lines_by_regex(lines, NODE_INSERT_PATTERN, "id bigint, symbol string")
    quoted = F.nullif("symbol", F.lit("NULL"))
    unquoted = F.substring(quoted, 2, F.length(quoted) - 2)
    return nodes.withColumn("symbol", F.replace(unquoted, F.lit("''"), F.lit("'")))


def parse_edges(lines: DataFrame) -> DataFrame:
    """Parse edge INSERT statements into source ``id`` and nullable target ``ref_id``."""
    edges = parse_lines_by_regex(lines, EDGE_INSERT_PATTERN, "id bigint, ref_id bigint")
    # The generator blocks predicate pushdown; each pushed-down filter would re-run the regex.
    return edges.select(F.inline(F.array(F.struct("*"))))


def parse_cipher(lines: DataFrame) -> DataFrame:
    """Parse the valid lines of a cipher table into ``letter`` and ``value``."""
    return parse_lines_by_regex(lines, CIPHER_LINE_PATTERN, "letter string, value int")


def parse_message(lines: DataFrame) -> DataFrame:
    """Parse the valid lines of an encoded message into ``seq`` and ``value``."""
    return parse_lines_by_regex(lines, MESSAGE_LINE_PATTERN, "seq int, value int")
