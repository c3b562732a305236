import pytest
import tokenizers

from quillwort.llm import jobs, jobs_sql
from quillwort.llm.inputs import (
    WORD_TOKENIZER,
    read_corpus_table,
    resolve_tokenizer_path,
)
from tests.llm.support import assert_native_plan, documents
from tests.support import assert_same_rows, get_data_dir, query_duckdb, tuples


@pytest.fixture(scope="module")
def folder():
    return get_data_dir("sf0.01")


@pytest.mark.parametrize(
    "name",
    [
        "document_jaccard_components",
        "document_near_duplicates",
        "document_quality_verdicts",
        "embedding_top_matches",
    ],
)
def test_job_matches_reference_sql(spark, folder, name):
    expected = query_duckdb(folder, getattr(jobs_sql, name.upper()))
    assert_same_rows(getattr(jobs, name)(spark, folder), expected)


def test_token_counts_match_reference_tokenizer(spark, folder):
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    texts = dict(tuples(query_duckdb(folder, "SELECT doc_id, text FROM documents")))
    count_rows = tuples(jobs.document_token_counts(spark, folder))
    assert len(count_rows) == len(texts)
    for doc_id, n_bytes, n_tokens, over_limit, n_chars_within_limit in count_rows:
        text = texts[doc_id]
        assert (n_bytes, n_tokens) == (len(text.encode()), len(tokenizer.encode(text)))
        assert over_limit == (n_tokens > 2048) == (n_chars_within_limit < len(text))


def test_saved_counts_are_reused_for_other_budgets_without_retokenizing(
    spark, tmp_path
):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    encode = tokenizers.Tokenizer.from_file(tokenizer_path).encode
    rows = [
        (1, None),
        (None, ""),
        *[(2, "An extraordinarily 😀  internationalization")] * 2,
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def iter_expected_rows(budget):
        yield 1, None, 0, 0, 0
        for doc_id, text in rows[1:]:
            truncated = max(
                text[:n]
                for n in range(len(text) + 1)
                if len(encode(text[:n])) <= budget
            )
            yield doc_id, truncated, len(encode(truncated)), len(encode(text)), len(
                text
            ) - len(truncated)

    counts_path = f"{tmp_path}/counts"
    initial_df = jobs.documents_within_budget(
        spark, str(tmp_path), tokenizer=tokenizer_path, output=counts_path
    )
    assert_same_rows(initial_df, iter_expected_rows(2048))
    for budget in (0, 2, 6):
        rerun_df = jobs.documents_within_budget(
            spark, "unread", budget=budget, counts=counts_path
        )
        assert_same_rows(rerun_df, iter_expected_rows(budget))
        assert_native_plan(rerun_df)


def test_quality_scores_predict_held_out_labels(spark, folder):
    scored_df = jobs.document_quality_scores(spark, folder).filter("held_out")
    labelled_df = scored_df.join(read_corpus_table(spark, folder, "labels"), "doc_id")
    assert labelled_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.95


def test_each_turn_counts_as_new_in_exactly_one_window(spark, folder):
    new_turns_df = (
        jobs.conversation_windows(spark, folder).groupBy("conv_id").sum("n_new")
    )
    turn_counts = query_duckdb(
        folder, "SELECT conv_id, count(*) FROM conversations GROUP BY 1"
    )
    assert tuples(new_turns_df) == tuples(turn_counts)


def test_mix_approximates_per_source_targets(spark, folder):
    mix_df = jobs.document_mix(spark, folder).join(
        read_corpus_table(spark, folder, "documents"), "doc_id"
    )
    mix_df.createOrReplaceTempView("mix")
    source_stats_df = spark.sql(
        "SELECT max(target), sum(taken), sum(size), max(size) FROM mix GROUP BY source"
    )
    targets, sampled_sizes, total_sizes, max_sizes = zip(*tuples(source_stats_df))
    assert sum(targets) == pytest.approx(1.5 * sum(total_sizes))
    assert all(
        abs(a - b) <= max_size / 2
        for a, b, max_size in zip(targets, sampled_sizes, max_sizes)
    )
