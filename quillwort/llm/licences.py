"""Detect licences by the digest of their canonical form, using only built-in Spark expressions.

The canonical form follows the SPDX matching guidelines: differences in case, punctuation,
whitespace, list numbers, copyright lines and equivalent spellings are ignored. The full text must
match, so a single changed word, such as an added "not", prevents a match.
"""

import json
from collections.abc import Iterable, Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from quillwort.functions.arrays import evaluate_once
from quillwort.llm.columns import document_key, text_or_empty
from quillwort.llm.licence_texts import (
    LONG_LICENCE_DIGESTS,
    LONG_LICENCE_PREFIXES,
    build_licence_variants,
)
from quillwort.plans.skew import lookup_join
from quillwort.plans.workspace import materialize_and_measure, make_unique_path
from quillwort.sources.lines import get_line_columns

# Maps word stems to their canonical spelling, in lower case and without spaces or hyphens.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyrightholder": "copyrightowner",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

# A span of paragraphs is hashed only if its prefix and its length each match a known licence. The
# prefix hash and length are compared modulo the bucket count to keep the lookup sets bounded.
OPENING_LETTERS, LEAD_CHARS = 12, 40
PREFIX_HASH_BUCKETS = 1 << 16

# A full stop ends a sentence only after a long word or before three words, to skip those in names.
_SENTENCE_END = (
    r"\.(?:(?<=\p{L}{5}\.)\h+(?=\p{L})|\h+(?!and\h)(?=(?:[\p{L}-]++\h+){2}\p{L}))"
)
# Copyright notices and list numbers match at the start of a lower-cased line, after comment markers.
_COPYRIGHT = (
    r"(?:copyright\h*(?:\(c\)|©|\d{4}|[<\[{]y)|©|\(c\)\h*\d{4})"
    rf"[^\n]*?(?:{_SENTENCE_END}|(?![^\n]))"
)
# The block of line comments at the top of a source file, after an optional shebang.
_LEADING_COMMENT = (
    r"\A((?:#![^\n]*+\n)?+\s*+)((#|//|--|;|%)[^\n]*+\n(?:\h*+\3[^\n]*+\n)*+)"
)
_IGNORED_PATTERN = rf"\n[\h#*/;%>-]*+(?:{_COPYRIGHT}|\(?\d{{1,2}}[.)]\h)"


def read_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as ``licence`` (the file name without ``.txt``) and ``text``."""
    files = spark.read.text(folder, wholetext=True).select(*get_line_columns())
    name = F.regexp_replace("file_name", r"\.txt\z", "")
    return files.select(name.alias("licence"), F.col("line").alias("text"))


def compute_licence_digests(known: DataFrame) -> DataFrame:
    """Replace the ``text`` of each ``licence`` with its canonical size, digest and prefix hash."""
    canonical_df = known.select(
        "licence", _respelled(_joined(_normalize_lines())).alias("unit")
    )
    size = F.length("unit").alias("size")
    prefix_hash = _prefix_hash(F.col("unit")).alias("opening")
    return canonical_df.select("licence", size, _digest("unit"), prefix_hash)


def built_in_digests(spark: SparkSession) -> DataFrame:
    """Return :func:`compute_licence_digests` rows for common licences, headers and notices."""
    variants_df = _literal_table(
        spark, "licence string, text string", build_licence_variants()
    )
    long_digests_df = _literal_table(
        spark, "licence string, size int, digest string", LONG_LICENCE_DIGESTS
    )
    titles_df = _literal_table(
        spark, "text string, licence string", zip(LONG_LICENCE_PREFIXES)
    )
    dfs = [
        compute_licence_digests(variants_df),
        long_digests_df,
        compute_licence_digests(titles_df).select("opening"),
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def scan_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``whole_text_licence`` and ``licences`` for each document.

    ``whole_text_licence`` is the licence matching the entire document, or null. If several share a
    digest, the first in sort order is used. ``licences`` is a sorted array that also includes those
    matching a full line, paragraph or span of paragraphs; a file's leading comment ends a paragraph.

    If given, ``known (licence, text)`` replaces the built-in licences. The digests are broadcast if
    small enough. Text that is null, empty or only a copyright notice matches nothing. Rows with the
    same id and text are deduplicated, and null ids are preserved.
    """
    spark = docs.sparkSession
    reference_df = (
        built_in_digests(spark) if known is None else compute_licence_digests(known)
    )
    digests_df, stats = materialize_and_measure(
        reference_df.distinct(),
        make_unique_path(spark, "licences"),
        longest=F.max("size"),
        sizes=F.collect_set(F.col("size") % PREFIX_HASH_BUCKETS),
        openings=F.collect_set("opening"),
    )

    normalized_text = F.col("letters")
    paragraphs = F.split("letters", "\n\n+")
    spans = evaluate_once(paragraphs, partial(_find_candidate_spans, stats))
    segments = F.concat(
        F.array(normalized_text), paragraphs, F.split(normalized_text, "\n"), spans
    )
    segments_df = (
        docs.select(
            "doc_id", document_key().alias("key"), _normalize_lines().alias("letters")
        )
        .select(
            "doc_id",
            "key",
            F.posexplode_outer(F.array_distinct(segments)).alias("at", "part"),
        )
        .select("doc_id", "key", "at", _joined(F.col("part")).alias("unit"))
    )
    # Spelling normalization never halves a text, so skip segments much longer than every licence.
    may_match = F.length("unit").between(1, 2 * (stats["longest"] or 0) + 100)
    digest = _digest(F.when(may_match, _respelled(F.col("unit"))))
    hashed_df = segments_df.select("doc_id", "key", "at", digest)
    matches = lookup_join(hashed_df, digests_df.drop("size"), "digest", "left").groupBy(
        "doc_id", "key"
    )
    return matches.agg(
        F.min(F.when(F.col("at") == 0, F.col("licence"))).alias("whole_text_licence"),
        F.sort_array(F.collect_set("licence")).alias("licences"),
    ).drop("key")


def _find_candidate_spans(known: Mapping[str, Any], paragraphs: Column) -> Column:
    """Return the spans of consecutive paragraphs with a ``known`` prefix hash and size."""

    def has_known_prefix(start: Column) -> Column:
        first, second = (
            F.left(F.get(paragraphs, start + n), F.lit(LEAD_CHARS)) for n in (-1, 0)
        )
        prefix = _joined(F.concat_ws("", first, second))
        return _prefix_hash(_respelled(prefix)).isin(*known["openings"])

    def extend_span(acc: Column, paragraph: Column) -> Column:
        size = acc["size"] + F.length(_respelled(_joined(paragraph)))
        n = acc["n"] + 1
        has_known_size = (size % PREFIX_HASH_BUCKETS).isin(*known["sizes"])
        ends = F.when(has_known_size, F.array_append(acc["ends"], n)).otherwise(
            acc["ends"]
        )
        next_acc = F.struct(size.alias("size"), n.alias("n"), ends.alias("ends"))
        return F.when(acc["size"] < (known["longest"] or 0), next_acc).otherwise(acc)

    def find_spans_from(start: Column) -> Column:
        initial = F.expr(
            "struct(0 AS size, 0 AS n, cast(array() AS array<int>) AS ends)"
        )
        ends = F.aggregate(
            F.slice(paragraphs, start, known["longest"] or 0), initial, extend_span
        )["ends"]
        return F.transform(
            ends, lambda n: F.array_join(F.slice(paragraphs, start, n), "")
        )

    starts = F.filter(F.sequence(F.lit(1), F.size(paragraphs)), has_known_prefix)
    return F.flatten(F.transform(starts, find_spans_from))


def _prefix_hash(segment: Column) -> Column:
    return F.pmod(F.hash(F.left(segment, F.lit(OPENING_LETTERS))), PREFIX_HASH_BUCKETS)


def _literal_table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    rows_json = F.lit(json.dumps([dict(zip(schema.names, row)) for row in rows]))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(rows_json, ArrayType(schema)))
    )


def _normalize_lines() -> Column:
    """Lower-case ``text``, strip ignored patterns and keep only letters, digits and newlines."""
    header_separated = F.regexp_replace(text_or_empty(), _LEADING_COMMENT, "$1\n$2\n")
    lines = F.concat(F.lit("\n"), F.lower(header_separated))
    cleaned = F.replace(
        F.regexp_replace(lines, _IGNORED_PATTERN, "\n"), F.lit("&"), F.lit("and")
    )
    return F.btrim(F.regexp_replace(cleaned, r"[^\p{L}\p{N}\n]+", ""), F.lit("\n"))


def _joined(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"))


def _respelled(segment: Column) -> Column:
    """Normalize spellings and remove "all rights reserved" unless it is the entire segment."""
    trimmed = F.coalesce(
        F.nullif(F.replace(segment, F.lit("allrightsreserved")), F.lit("")), segment
    )
    replacements = EQUIVALENT_SPELLINGS.items()
    return reduce(
        lambda text, pair: F.replace(text, *map(F.lit, pair)), replacements, trimmed
    )


def _digest(segment: Column | str) -> Column:
    return F.sha2(segment, 256).alias("digest")
