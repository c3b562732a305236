from collections import Counter
from random import Random

from pyspark.sql import functions as F

from quillwort.llm.columns import text_or_empty
from quillwort.llm.quality_rules import (
    Measures,
    Rule,
    apply_rules,
    first_rejecting_rule,
    drop_rejected,
    order_rules,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_native_plan,
    make_edge_case_texts,
    documents,
    make_random_text,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_rows, tuples


def brute_force_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    random = Random(4)
    texts = [
        None,
        "",
        "a a a",
        "a a a a",
        "x\nx\n \n \nx\r\nx",
        "a\vb\fc a b c",
        *make_edge_case_texts(200, 40),
    ]
    texts += [make_random_text(random, size, vocabulary=4) for size in range(40)] + [
        make_random_text(random, 200_000, 150)
    ]
    metrics_df = documents(spark, enumerate(texts)).select(
        "doc_id", *Measures.of(text_or_empty())
    )
    assert_same_rows(
        metrics_df,
        [(i, *brute_force_quality_metrics(text)) for i, text in enumerate(texts)],
    )


def test_each_default_rule_rejects_matching_low_quality_text(spark):
    random = Random(5)
    clean_text = make_random_text(random, 50)
    cases = {
        clean_text: None,
        None: "too_few_words",
        "": "too_few_words",
        make_random_text(random, 49): "too_few_words",
        f"{clean_text} {clean_text}": "repeated_phrases",
        clean_text.replace(" ", "### "): "symbols",
        make_random_text(random, 200) + "\nmenu" * 5: "repeated_lines",
        clean_text.replace(" ", "x" * 30 + " "): "odd_word_length",
        clean_text.upper(): "shouting",
        " ".join(map(str, range(1000, 1100))): "mostly_digits",
    }
    rows = [*enumerate(cases), (0, clean_text), (None, clean_text)]
    docs = add_conflicting_columns(documents(spark, rows)).withColumn(
        "rejected_by", F.lit(7)
    )
    result_df = apply_rules(docs)
    assert_same_rows(
        result_df, [(*row, *CONFLICTING_COLUMNS, cases[row[1]]) for row in rows]
    )
    assert_same_rows(
        drop_rejected(docs),
        [(*row, *CONFLICTING_COLUMNS, 7) for row in rows if row[1] == clean_text],
    )
    assert_native_plan(result_df)


def test_rules_are_ordered_by_rejections_per_cost_on_remaining_rows(spark):
    docs = spark.range(0, 1200, 1, 1).selectExpr("id AS doc_id", "string(id) AS text")

    def make_predicate_with_cost(n_repeats, condition):
        return (F.length(F.sha2(F.repeat("text", n_repeats), 512)) > 0) & F.expr(
            condition
        )

    rules = [
        Rule("idle", make_predicate_with_cost(3000, "doc_id < 0")),
        Rule("dear", make_predicate_with_cost(200_000, "doc_id % 3 > 0")),
        Rule("overlapping", make_predicate_with_cost(20_000, "doc_id % 4 = 0")),
        Rule("cheap", make_predicate_with_cost(3000, "doc_id % 2 = 0")),
    ]
    first, second, *_ = order_rules(docs, rules, sample_rows=200)
    assert (first.rule.name, second.rule.name) == ("cheap", "dear")
    assert 0.35 < first.rejected_share < 0.65
    assert second.seconds_per_document > first.seconds_per_document


def test_rules_short_circuit_after_first_rejection(spark):
    is_odd = F.col("id") % 2 == 1
    rules = [
        Rule("odd", is_odd),
        Rule("trap", F.assert_true(~is_odd).isNotNull()),
        Rule("null", F.lit(None) > 1),
    ]
    assert tuples(spark.range(2).select("id", first_rejecting_rule(rules))) == [
        (0, None),
        (1, "odd"),
    ]


def test_handles_empty_input_and_empty_rule_list(spark):
    assert apply_rules(documents(spark, [])).isEmpty()
    assert tuples(drop_rejected(documents(spark, [(1, None)]), [])) == [(1, None)]
