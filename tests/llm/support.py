"""Helpers for building and checking small synthetic test corpora."""

import re
from random import Random
from string import ascii_lowercase, ascii_uppercase

from quillwort.plans.sizing import create_df_from_rows

# Tokenizer edge cases: contractions, special tokens, combining marks and rare characters.
EDGE_CASE_FRAGMENTS = [
    *(
        " ",
        " ",
        "  ",
        "     ",
        "\n",
        "\t",
        "\r",
        "\0",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\u200d",
    ),
    *("a", "e", "E", "l", "v", "the", "ing", "aaaa", "1", "23", "½", "!", "...", "▁"),
    *("'", "'s", "'re", "'ll", "'R", "<|endoftext|>", "<|", "|>", "<s>"),
    *("é", "e\u0301", "\u0301", "\u0323", "\u0338", "\u212b", "\u0958", "\u0f73"),
    *("İ", "Σ", "ß", "ﬁ", "😀", "𝔘", "梦", "\u1100", "\u1161", "\u11a8"),
]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "id",
    "lines",
    "kept",
    "digest",
    "group",
    "draw",
    "count",
    "a.b c",
]


def documents(spark, rows):
    return create_df_from_rows(spark, "doc_id long, text string", list(rows))


def add_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def tokenize_lowercase(text):
    return words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def make_random_text(random: Random, n_words: int, vocabulary: int = 5000) -> str:
    word_ids = (str(random.randrange(vocabulary)) for _ in range(n_words))
    return " ".join(
        "t" + word_id.translate(str.maketrans("0123456789", "aeiourstln"))
        for word_id in word_ids
    )


def apply_random_edits(random: Random, text: str, n_edits: int) -> str:
    """Return the text with words randomly replaced, inserted or deleted."""
    tokens = text.split(" ")
    for _ in range(n_edits):
        pos = random.randrange(len(tokens) + 1)
        tokens[pos : pos + random.randrange(2)] = [
            make_random_text(random, 1)
        ] * random.randrange(2)
    return " ".join(tokens)


def make_edge_case_texts(count: int, fragment_limit: int = 14) -> list[str]:
    random = Random(count)
    return [
        "".join(random.choices(EDGE_CASE_FRAGMENTS, k=random.randrange(fragment_limit)))
        for _ in range(count)
    ]


def is_similar(a: set, b: set, threshold_percent: int = 80) -> bool:
    return bool(a) and 100 * len(a & b) >= threshold_percent * (
        len(a) + len(b) - len(a & b)
    )


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)
