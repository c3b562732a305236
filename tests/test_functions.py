import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillwort.functions import arrays, characters, numeric, text


@pytest.fixture
def evaluate(spark):
    def run(expression, schema, *rows):
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return run


def test_words_contain_only_ascii_letters(evaluate):
    lowercases_to_ascii = "a\u212ab\u0130c"
    actual = evaluate(
        text.words("t"), "t string", ["Caf\u00e9 au2LAIT"], [lowercases_to_ascii], [""]
    )
    assert actual == [["caf", "au", "lait"], ["a", "b", "c"], []]


def test_split_on_spaces_keeps_empty_tokens(evaluate):
    actual = evaluate(text.split_on_spaces("t"), "t string", [" A,  b\tc "], [""])
    assert actual == [["", "A,", "", "b\tc", ""], [""]]


def test_extract_field_returns_null_for_missing_field(evaluate):
    actual = evaluate(
        text.extract_field("t", "|", 2), "t string", ["a|b|c|d|e"], ["a|b|"], ["a"]
    )
    assert actual == ["c", "", None]


def test_is_number_rejects_trailing_newline_and_non_ascii_digits(evaluate):
    actual = evaluate(
        text.is_number("t"), "t string", [" -1.50 "], ["1\n"], ["\u0663"], ["nan"]
    )
    assert actual == [True, False, False, False]


def test_relative_frequencies(evaluate):
    actual = evaluate(
        text.relative_frequencies("t"), "t array<string>", [list("babb")], [[]]
    )
    assert actual == [{"a": 0.25, "b": 0.75}, {}]


def test_rounded_ratio_rounds_half_up_exactly(evaluate):
    just_below_half = (5 * 10**15 - 1, 10**18)
    ratio = numeric.rounded_ratio(F.col("a"), F.col("b"))
    actual = evaluate(
        ratio, "a long, b long", (1, 8), (201, 200), just_below_half, (1, 0)
    )
    assert actual == [Decimal("0.13"), Decimal("1.01"), Decimal("0.00"), None]


def test_log_factorial_has_double_precision(evaluate):
    numbers = [*range(40), 5000, 2**31 - 1]
    actual = evaluate(numeric.log_factorial(F.col("n")), "n int", *zip(numbers))
    assert actual == pytest.approx([math.lgamma(n + 1) for n in numbers], rel=1e-14)


def test_binomial_log_pmf_is_null_only_for_impossible_outcomes(evaluate):
    log_pmf = numeric.binomial_log_pmf(F.col("k"), F.col("n"), F.col("p"))
    rows = [
        (1, 2, 0.5),
        (0, 9, 0.0),
        (9, 9, 1.0),
        (0, 5000, 0.9),
        (1, 9, 0.0),
        (8, 9, 1.0),
    ]
    actual = evaluate(log_pmf, "k int, n int, p double", *rows)
    assert actual == pytest.approx(
        [math.log(0.5), 0, 0, 5000 * math.log(0.1), None, None]
    )


def test_logistic_functions_are_stable_for_large_margins(evaluate):
    margin = F.col("m")
    expression = F.array(
        numeric.sigmoid(margin), numeric.logistic_loss(margin, F.lit(0))
    )
    actual = evaluate(expression, "m double", [0.0], [1000.0], [-1000.0])
    assert np.allclose(actual, [[0.5, math.log(2)], [1, 1000], [0, 0]])


def test_softmax_is_stable_for_large_logits_and_argmax_breaks_ties_by_lowest_class(
    evaluate,
):
    expression = F.struct(
        arrays.softmax("z"), arrays.argmax("z"), arrays.cross_entropy("z", F.lit(0))
    )
    ((probabilities, predicted, loss),) = evaluate(
        expression, "z array<double>", [[-1000.0, 1000.0, 1000.0]]
    )
    assert (probabilities, predicted) == ([0, 0.5, 0.5], 1)
    assert loss == pytest.approx(2000 + math.log(2))


def test_dot_product_and_euclidean_distance(evaluate):
    expression = F.array(arrays.dot("a", "b"), arrays.euclidean_distance("a", "b"))
    assert evaluate(
        expression, "a array<float>, b array<int>", ([1.0, 2.0], [4, 6])
    ) == [[16, 5]]


def test_skipped_characters_become_trailing_padding(evaluate):
    expression = F.struct(
        characters.padded_codes("t", 5), characters.one_hot_features("t", 5)
    )
    ((codes, active_features),) = evaluate(expression, "t string", ["b\U0001f4d6a"])
    assert codes == [-1, -1, 98, 97, -1]
    assert active_features == [97 * 5 + 3, 98 * 5 + 2]
