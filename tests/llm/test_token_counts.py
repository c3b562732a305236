import tracemalloc
from itertools import product
from random import Random

import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from quillwort.llm.byte_level_model import ByteLevelModel
from quillwort.llm.inputs import PIECE_MODEL, WORD_TOKENIZER, resolve_tokenizer_path
from quillwort.llm.token_counts import (
    count_prefixes,
    tokens_in_prefix,
    total_tokens,
    truncate_to_budget,
    with_prefix_tokens,
)
from quillwort.llm.word_end_model import WordEndModel
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_edge_case_texts,
    documents,
    make_random_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def make_reference_token_counter(name):
    if name == PIECE_MODEL:
        model = sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(name)
        )
        return lambda text: len(model.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, PIECE_MODEL, BYTE_TOKENIZER_FILE])
def test_prefix_counts_match_reference_tokenizer(spark, name, tiny_limits):
    texts = [
        *make_edge_case_texts(2000),
        "They're sure we've won!'s it'll",
        "a" * 300,
        "e" + "́" * 80,
    ]
    count_tokens = make_reference_token_counter(name)
    counts_df = with_prefix_tokens(
        documents(spark, enumerate(texts)), resolve_tokenizer_path(name)
    )
    expected = (
        [count_tokens(text[:n]) for n in range(len(text) + 1)] for text in texts
    )
    assert_same_rows(counts_df.drop("text"), enumerate(expected))
    assert "Exchange" not in get_physical_plan(counts_df)


def test_prefix_counts_within_combining_mark_sequences():
    random = Random(11)
    count_tokens = make_reference_token_counter(WORD_TOKENIZER)
    model = WordEndModel(resolve_tokenizer_path(WORD_TOKENIZER))
    bases = [
        "e",
        " ",
        "the",
        "<",
        "'",
        "ก",
        "क",
        "α",
        "\u093e",
        "\u1100\u1161",
        "<|endoftext|>",
    ]
    combining_marks = (
        "\u0301\u0302\u0323\u0338\u0344\u0345\u0361\u064e\u094d\u0e38\u0e48\u0f73\u1df6"
    )
    for _ in range(150):
        runs = (
            random.choices(random.sample(combining_marks, 3), k=random.randrange(50))
            for _ in range(3)
        )
        text = "".join(random.choice(bases) + "".join(run) for run in runs)
        (counts,) = next(count_prefixes(model, pa.array([f" {text}"]))).to_pylist()
        assert counts == [count_tokens(text[:n]) for n in range(len(text) + 1)]


def test_long_combining_mark_sequence_uses_bounded_memory():
    text = "e" + "".join(Random(12).choices("\u0301\u0302\u0323\u0327", k=20_000))
    model = WordEndModel(resolve_tokenizer_path(WORD_TOKENIZER))
    count_tokens = make_reference_token_counter(WORD_TOKENIZER)
    tracemalloc.start()
    try:
        (counts,) = next(count_prefixes(model, pa.array([f" {text}"]))).to_pylist()
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
    finally:
        tracemalloc.stop()
    assert counts[1::1000] == [
        count_tokens(text[:n]) for n in range(1, len(text) + 1, 1000)
    ]


def test_byte_level_prefix_counts_around_whitespace():
    model = ByteLevelModel(resolve_tokenizer_path(BYTE_TOKENIZER_FILE))
    count_tokens = make_reference_token_counter(BYTE_TOKENIZER_FILE)
    fragments = [
        "",
        " ",
        "\n",
        "\xa0",
        "à",
        "'",
        "re",
        "7",
        "<|endo",
        "ftext|>",
        "<|endoftext|>",
    ]
    for texts in ([""], list(map("".join, product(fragments, repeat=4)))):
        counts = pa.concat_arrays(
            list(model.count_prefixes(pa.array(texts)))
        ).to_pylist()
        assert counts == [
            [count_tokens(text[:n]) for n in range(len(text) + 1)] for text in texts
        ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER_FILE])
def test_total_tokens_handles_edge_case_rows(spark, name):
    long_text = make_random_text(Random(10), 200_000)
    rows = [(1, None), (2, ""), (None, " "), (3, "twice"), (3, "twice"), (4, long_text)]
    rows.append((5, long_text[:60_000].replace(" ", "")))
    count_tokens = make_reference_token_counter(name)
    docs = add_conflicting_columns(documents(spark, rows))
    counts_df = with_prefix_tokens(docs, resolve_tokenizer_path(name))
    totals_df = counts_df.withColumn(
        "prefix_tokens", total_tokens(counts_df.prefix_tokens)
    )
    assert_same_rows(
        totals_df,
        [(*row, *CONFLICTING_COLUMNS, count_tokens(row[1] or "")) for row in rows],
    )
    assert with_prefix_tokens(
        documents(spark, []), resolve_tokenizer_path(name)
    ).isEmpty()


def test_truncation_finds_longest_prefix_with_non_monotonic_counts(spark):
    text = "An extraordinarily 😀 internationalization"
    count_tokens = make_reference_token_counter(WORD_TOKENIZER)
    prefixes = [text[:n] for n in range(len(text) + 1)]
    assert list(map(count_tokens, prefixes)) != sorted(map(count_tokens, prefixes))
    docs = documents(spark, [(n, text) for n in range(-1, 50)])
    counts_df = with_prefix_tokens(docs, resolve_tokenizer_path(WORD_TOKENIZER))
    n = counts_df.doc_id
    prefix_counts = counts_df.prefix_tokens
    result_df = counts_df.select(
        n,
        truncate_to_budget(counts_df.text, prefix_counts, n),
        tokens_in_prefix(prefix_counts, n),
    )
    expected = [
        (
            n,
            max((p for p in prefixes if count_tokens(p) <= n), default=""),
            count_tokens(text[: max(n, 0)]),
        )
        for n in range(-1, 50)
    ]
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize(
    ("splitter", "complaint"),
    [
        (tokenizers.pre_tokenizers.Whitespace(), "word ends"),
        (
            tokenizers.pre_tokenizers.ByteLevel(add_prefix_space=True),
            "plain byte-level",
        ),
    ],
)
def test_unsupported_tokenizer_raises_value_error(spark, tmp_path, splitter, complaint):
    tokenizer = tokenizers.Tokenizer.from_file(
        resolve_tokenizer_path(BYTE_TOKENIZER_FILE)
    )
    tokenizer.pre_tokenizer = splitter
    tokenizer.save(f"{tmp_path}/other.json")
    with pytest.raises(ValueError, match=complaint):
        with_prefix_tokens(documents(spark, []), f"{tmp_path}/other.json")
