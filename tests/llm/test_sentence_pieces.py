from itertools import product
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import sentencepiece

from quillwort.llm import sentence_pieces
from quillwort.llm.inputs import PIECE_MODEL, resolve_tokenizer_path
from quillwort.llm.piece_model import PieceModel
from quillwort.llm.sentence_pieces import (
    SentencePieceCodec,
    best_boundary_states,
    max_plus_product,
)
from quillwort.plans.scratch import ScratchSpace
from quillwort.plans.sizing import create_df_from_rows
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    make_edge_case_texts,
    documents,
    make_random_text,
    add_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, tuples


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )


@pytest.mark.parametrize(
    ("chunk_chars", "n_words"), [(16, 300), (37, 300), (1 << 15, 200_000)]
)
def test_encoding_matches_sentencepiece_across_chunk_sizes(
    spark, library, chunk_chars, n_words
):
    long_text = make_random_text(Random(11), n_words)
    char_runs = [
        char * size for char in "a =" for size in (15, 16, 17, 31, 32, 33, 201)
    ]
    texts = [
        None,
        "",
        long_text,
        long_text,
        long_text[:50_000].replace(" ", ""),
        *char_runs,
        *make_edge_case_texts(300, 60),
    ]
    rows = [*enumerate(texts), (2, long_text), (None, "no id")]
    codec = SentencePieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL), chunk_chars)
    encoded_df = codec.encode(add_conflicting_columns(documents(spark, rows)))
    expected = [
        (
            doc_id,
            text,
            *CONFLICTING_COLUMNS,
            library.encode(text or ""),
            True,
            (text or "").replace("▁", " "),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        encoded_df.withColumn("decoded", codec.decode(encoded_df.ids)), expected
    )


def test_consecutive_duplicates_are_encoded_once(library, monkeypatch, tiny_limits):
    model = PieceModel(resolve_tokenizer_path(PIECE_MODEL))
    batch_sizes = []
    original_encode = model.encode
    monkeypatch.setattr(
        model,
        "encode",
        lambda texts: batch_sizes.append(len(texts)) or original_encode(texts),
    )
    texts = [
        make_random_text(Random(n), 200) for n in range(40) for _ in range(1 + n % 3)
    ]
    output_batches = list(
        sentence_pieces._encode_and_verify(
            model, pa.array(f" {text}" for text in texts)
        )
    )
    expected = [{"ids": ids, "round_trip": True} for ids in library.encode(texts)]
    assert pa.concat_arrays(output_batches).to_pylist() == expected
    assert batch_sizes == [40] and len(output_batches) > 1


def test_unigram_model_uses_viterbi_segmentation(spark, library, tmp_path):
    # Synthetic test model: append a protobuf field that sets the model type to unigram.
    path = tmp_path / "unigram.model"
    path.write_bytes(
        Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes() + b"\x12\x02\x18\x01"
    )
    scores = {
        library.id_to_piece(n).replace("▁", " "): library.get_score(n)
        for n in range(259, 32000)
    }

    def compute_viterbi_score(text):
        best_scores = [0.0]
        for end in range(1, len(text) + 1):
            starts = (
                start
                for start in range(max(end - 16, 0), end)
                if text[start:end] in scores
            )
            best_scores.append(
                max(best_scores[start] + scores[text[start:end]] for start in starts)
            )
        return best_scores[-1]

    texts = [make_random_text(Random(n), 40).replace(" ", "", n) for n in range(40)]
    codec = SentencePieceCodec(spark, str(path), chunk_chars=20)
    encoded_rows = tuples(
        codec.encode(documents(spark, enumerate(texts))).drop("round_trip")
    )
    for _, text, ids in encoded_rows:
        assert library.decode(ids) == text
        assert sum(map(library.get_score, ids)) == compute_viterbi_score(f" {text}")
    assert any(ids != library.encode(text) for _, text, ids in encoded_rows)


def test_decoding_edge_case_ids_matches_sentencepiece(spark, library):
    word_ids = library.encode("word")
    id_lists = [
        [],
        [1, *word_ids, 2],
        [*word_ids, 0],
        [*word_ids, 3 + 0xF0, 3 + 0x9F, *word_ids],
    ]
    rows = [
        *enumerate(id_lists),
        (4, None),
        (5, [*word_ids, None]),
        (6, [*word_ids, 10**6]),
    ]
    df = create_df_from_rows(spark, "n long, ids array<int>", rows)
    codec = SentencePieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL))
    expected = [
        library.decode(ids) if ids else ""
        for ids in [*id_lists, [], id_lists[2], id_lists[2]]
    ]
    assert_same_rows(df.select("n", codec.decode(df.ids)), enumerate(expected))
    assert codec.encode(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("n_chunks", [1, 2, 3, 6, 7])
def test_best_boundary_states_match_brute_force(n_chunks):
    random = Random(n_chunks)
    states = [[0], *[[1, 2, 3]] * (n_chunks - 1), [0]]
    matrices = [
        {cell: random.random() for cell in product(*boundary_states)}
        for boundary_states in zip(states, states[1:])
    ]
    best_path = max(
        product(*states),
        key=lambda path: sum(map(dict.get, matrices, zip(path, path[1:]))),
    )
    assert best_boundary_states(matrices) == list(best_path)


def test_max_plus_product_is_associative():
    random = Random(0)
    a, b, c = (
        {cell: random.randrange(99) for cell in product(range(3), repeat=2)}
        for _ in "abc"
    )
    left_associated = max_plus_product(max_plus_product(a, b)[0], c)[0]
    assert left_associated == max_plus_product(a, max_plus_product(b, c)[0])[0]


def test_long_texts_use_broadcast_join_for_boundaries_but_not_token_ids(
    spark, monkeypatch
):
    plans, original_keep = [], ScratchSpace.keep
    monkeypatch.setattr(
        ScratchSpace,
        "keep",
        lambda *args: plans.append(get_physical_plan(args[1])) or original_keep(*args),
    )
    codec = SentencePieceCodec(
        spark, resolve_tokenizer_path(PIECE_MODEL), chunk_chars=64
    )
    encoded_df = codec.encode(documents(spark, [(1, make_random_text(Random(3), 200))]))
    assert "BroadcastHashJoin" in plans[0] and "SortMergeJoin" not in plans[0]
    assert "Broadcast" not in get_physical_plan(encoded_df)
    assert tuples(encoded_df.select("round_trip")) == [(True,)]
