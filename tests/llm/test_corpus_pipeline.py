from collections import Counter
from random import Random

import sentencepiece

import corpus_pipeline
from quillwort.llm.inputs import PIECE_MODEL, resolve_tokenizer_path
from quillwort.plans.sizing import create_df_from_rows
from tests.llm.support import make_random_text, add_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    random = Random(12)
    clean_texts = [make_random_text(random, 60) for _ in range(60)] + [
        make_random_text(random, 12_000, 10**6)
    ]
    rewrapped = clean_texts[1].replace(" ", "\n", 30).replace("\n", " ", 29)
    texts = [
        *clean_texts,
        None,
        "too short",
        clean_texts[0],
        rewrapped,
        f"{clean_texts[2]}\n{make_random_text(random, 60)}",
    ]
    rows = [
        (n, text, None, [None, "a", "b"][n % 3], len(text or ""))
        for n, text in enumerate(texts)
    ]
    docs_df = add_conflicting_columns(
        create_df_from_rows(spark, DOCUMENTS_SCHEMA, [*rows, rows[3]])
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    encoded = corpus_pipeline.run(
        spark, str(tmp_path), output=str(tmp_path / "out")
    ).collect()

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    filtered, line_deduped, doc_deduped, mixed = (df.collect() for df in stage_dfs[:-1])
    assert sorted(row.doc_id for row in filtered) == sorted([*range(61), 3, 63, 64, 65])
    assert sorted(row.doc_id for row in line_deduped) == sorted([*range(61), 3, 64, 65])
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    assert sorted(row[:2] for row in doc_deduped) == [
        *enumerate(clean_texts),
        (65, texts[65].split("\n")[1]),
    ]
    assert set(mixed) <= set(doc_deduped) and max(Counter(mixed).values()) == 2
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL)
    )
    expected = sorted((row.doc_id, tokenizer.encode(row.text), True) for row in mixed)
    assert sorted((row.doc_id, row.ids, row.round_trip) for row in encoded) == expected


def test_line_dedup_drops_remainder_of_near_duplicate(spark):
    random = Random(13)
    lines = [make_random_text(random, 20) for _ in range(12)]
    texts = [
        "\n".join(lines),
        "\n".join([*lines[:5], make_random_text(random, 20), *lines[6:]]),
        "short",
    ]
    docs_df = create_df_from_rows(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "en", "a", 0) for n, text in enumerate(texts)],
    )
    stages = dict(corpus_pipeline.STAGES)
    original_conf = spark.conf.getAll
    encoded_df = stages["sentencepiece"](
        spark, stages["line_dedup"](spark, docs_df, ""), ""
    )
    assert (
        sorted(row.doc_id for row in encoded_df.collect()) == [0, 2]
        and spark.conf.getAll == original_conf
    )


def test_each_stage_handles_null_rows(spark):
    docs_df = create_df_from_rows(
        spark, DOCUMENTS_SCHEMA, [(None,) * 5, (None,) * 5, (1, "", None, None, None)]
    )
    row_counts = {
        name: stage(spark, docs_df, "").toArrow().num_rows
        for name, stage in corpus_pipeline.STAGES
    }
    assert list(row_counts.values()) == [0, 3, 2, 0, 3]


def test_handles_empty_corpus(spark, tmp_path):
    create_df_from_rows(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.isEmpty() and encoded_df.columns[-2:] == ["ids", "round_trip"]
