"""Quality rules applied as a short-circuit cascade, ordered by rejection rate per unit cost.

Every rule is profiled on a sample. The cascade starts with the rule that rejects the most documents
per second, followed by the best rule for the remaining documents, and so on (greedy ordering of
pipelined filters; Babu et al., SIGMOD 2004). Once a rule rejects a document, later rules are skipped.
The order affects the cost and which rule is reported, but never whether a document is rejected.

Only built-in Spark expressions are used, and documents are never shuffled.
"""

import logging
import math
from collections.abc import Callable, Sequence
from functools import reduce
from string import whitespace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quillwort.functions.arrays import evaluate_once
from quillwort.llm.columns import has_word, text_or_empty, split_words

log = logging.getLogger(__name__)

MIN_WORDS = 50
SYMBOLS = "[#*$%&|<>]"
PHRASE_WORDS = 3


class Rule(NamedTuple):
    """A named rejection predicate on a document's columns. A null result does not reject."""

    name: str
    rejects: Column


class RuleEstimate(NamedTuple):
    """A rule's rejection rate and cost on the sampled documents that pass all earlier rules."""

    rule: Rule
    rejected_share: float
    seconds_per_document: float


class Measures(NamedTuple):
    """Text statistics, all 0 for an empty text. Words are delimited by ASCII whitespace.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts the non-blank lines that
    duplicate an earlier line. ``n_repeat_words`` counts the words covered by word trigrams that
    occur more than once.
    """

    n_words: Column
    word_chars: Column
    n_symbols: Column
    n_dup_lines: Column
    n_repeat_words: Column

    @classmethod
    def of(cls, text: Column) -> "Measures":
        """Build the expressions for a non-null text column. Each is evaluated only where used."""
        lines = F.filter(F.split(text, "\n"), has_word)
        counts = (
            F.size(split_words(text)),
            F.length(
                reduce(lambda acc, char: F.replace(acc, F.lit(char)), whitespace, text)
            ),
            _count_chars(text, SYMBOLS),
            evaluate_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            evaluate_once(split_words(text), _repeated_words),
        )
        return cls(*(count.cast("long") for count in counts))


def base_rules(measures: Measures) -> list[Rule]:
    """Return the rules that reject texts that are too short for training or mostly repetitive."""
    return [
        Rule("too_few_words", measures.n_words < MIN_WORDS),
        Rule("repeated_phrases", 100 * measures.n_repeat_words > 50 * measures.n_words),
    ]


def standard_rules(measures: Measures | None = None) -> list[Rule]:
    """Return the default rules for space-delimited languages, reusing ``measures`` if given."""
    text = text_or_empty()
    measures = measures or Measures.of(text)
    n_chars = F.length(text)
    n_lines = F.size(F.filter(F.split(text, "\n"), has_word))
    mean_word_length = F.try_divide(measures.word_chars, measures.n_words)
    return [
        *base_rules(measures),
        Rule("symbols", 100 * measures.n_symbols > 5 * n_chars),
        Rule("repeated_lines", 100 * measures.n_dup_lines > 50 * n_lines),
        Rule("odd_word_length", ~mean_word_length.between(2, 20)),
        Rule("shouting", 100 * _count_chars(text, r"\p{Lu}") > 35 * n_chars),
        Rule("mostly_digits", 100 * _count_chars(text, r"\d") > 50 * n_chars),
    ]


def apply_rules(
    docs: DataFrame, rules: Sequence[Rule] | None = None, sample_rows: int = 500
) -> DataFrame:
    """Add ``rejected_by``: the name of the first rule to reject the row, or null if none does.

    Rows are evaluated independently. The standard rules reject null or empty text as too short.
    """
    return docs.withColumn(
        "rejected_by", _build_ordered_cascade(docs, rules, sample_rows)
    )


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] | None = None, sample_rows: int = 500
) -> DataFrame:
    """Return the rows that :func:`apply_rules` would not reject, unchanged."""
    return docs.filter(_build_ordered_cascade(docs, rules, sample_rows).isNull())


def first_rejecting_rule(rules: Sequence[Rule]) -> Column:
    """Return the name of the first rule that rejects the row; later rules are not evaluated."""
    empty_case = F.when(F.lit(False), F.lit(""))
    return reduce(
        lambda acc, rule: acc.when(rule.rejects, rule.name), rules, empty_case
    )


def order_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 500
) -> list[RuleEstimate]:
    """Return rule estimates in cascade order, from about ``sample_rows`` rows sampled by id hash."""
    if not rules:
        return []
    sample_modulus = max(math.ceil(docs.count() / sample_rows), 1)
    profiles = docs.filter(F.pmod(F.xxhash64("doc_id"), sample_modulus) == 0).select(
        F.array(*map(_profile_rule, rules)).alias("trials")
    )
    nanos = F.array(*(F.sum(F.col("trials")[i]["nanos"]) for i in range(len(rules))))
    by_outcome = profiles.groupBy(F.col("trials.rejects").alias("rejects"))
    # Collects one row per distinct combination of rule outcomes in the sample.
    groups = by_outcome.agg(F.count("*").alias("n"), nanos.alias("nanos")).collect()
    return _greedy_order(rules, groups)


def _greedy_order(rules: Sequence[Rule], groups: list[Row]) -> list[RuleEstimate]:
    def estimate_rule(index: int) -> RuleEstimate:
        n_docs = max(sum(group.n for group in groups), 1)
        n_rejected = sum(group.n for group in groups if group.rejects[index])
        nanos = max(sum(group.nanos[index] for group in groups), 1)
        return RuleEstimate(rules[index], n_rejected / n_docs, nanos / n_docs / 1e9)

    def score_rule(index: int) -> tuple[float, float]:
        _, rejected_share, seconds = estimate_rule(index)
        return rejected_share / seconds, -seconds

    remaining, ordered = list(range(len(rules))), []
    while remaining:
        remaining.remove(best := max(remaining, key=score_rule))
        ordered.append(estimate_rule(best))
        groups = [group for group in groups if not group.rejects[best]]
    return ordered


def _build_ordered_cascade(
    docs: DataFrame, rules: Sequence[Rule] | None, sample_rows: int
) -> Column:
    ordered = order_rules(
        docs, standard_rules() if rules is None else rules, sample_rows
    )
    for rule, share, seconds in ordered:
        log.info(
            "%s rejects %.1f%% in %.0f µs each", rule.name, 100 * share, 1e6 * seconds
        )
    return first_rejecting_rule([estimate.rule for estimate in ordered])


def _profile_rule(rule: Rule) -> Column:
    """Return a struct of the rule's result and its evaluation time on the executor in nanoseconds."""
    clock = F.reflect(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    # Inside a lambda, Spark neither reorders subexpressions nor shares them with other rules.
    return evaluate_once(
        clock,
        lambda start: F.struct(
            rule.rejects.alias("rejects"), (clock - start).alias("nanos")
        ),
    )


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{char_class}+", ""))


def _repeated_words(words: Column) -> Column:
    """Count the words in repeated n-grams, finding candidates by hash and verifying them by text."""

    def ngram_at(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(PHRASE_WORDS)]

    def resolve_ngram(hash_key: Column) -> Column:
        pos = hash_key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(pos)).alias("phrase"), pos.alias("at")
        )

    starts = F.sequence(F.lit(0), F.size(words) - PHRASE_WORDS)
    hash_keys = F.transform(
        starts, lambda pos: F.shiftleft(F.hash(*ngram_at(pos)).cast("long"), 32) + pos
    )
    candidates = _filter_duplicates(hash_keys, lambda value: F.shiftright(value, 32))
    repeat_starts = _filter_duplicates(
        F.transform(candidates, resolve_ngram), lambda value: value["phrase"]
    )["at"]
    covered = F.flatten(
        F.transform(repeat_starts, lambda pos: F.sequence(pos, pos + PHRASE_WORDS - 1))
    )
    return F.when(
        F.size(words) > PHRASE_WORDS, F.size(F.array_distinct(covered))
    ).otherwise(0)


def _filter_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the elements whose key is not unique. The key must be a prefix of their sort order."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
            | (key(value) == key(F.get(sorted_values, i + 1))),
        )

    return evaluate_once(F.sort_array(values), keep_adjacent_duplicates)
