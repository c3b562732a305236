"""Pipeline stages from raw documents to token ids, each a function of ``(spark, docs, sf_dir)``.

Every stage except the last preserves its input columns, including any extra ones. Empty input
produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.llm.columns import packed, text_or_empty, unpack_columns, split_words
from quillwort.llm.inputs import PIECE_MODEL, resolve_tokenizer_path
from quillwort.llm.line_dedup import dedup_lines
from quillwort.llm.mixing import cyclic_weights, mix_sources, explode_copies
from quillwort.llm.near_duplicates import drop_near_duplicates
from quillwort.llm.quality_rules import MIN_WORDS, drop_rejected
from quillwort.llm.sentence_pieces import SentencePieceCodec
from quillwort.llm.text_batches import SMALL_BATCH_CONF
from quillwort.plans.workspace import default_settings, store

SOURCE_WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_COPIES = 2


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Duplicate rows are evaluated independently.
    """
    return drop_rejected(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that become too short.

    A modified document is dropped if it has fewer than ``MIN_WORDS`` words. Most of these are
    fragments of near-duplicates that no later stage could detect. ``n_chars`` is recomputed for
    modified texts. Other rows, including null and empty texts, pass through unchanged. Rows with
    the same id and text are treated as one document and all get the same result.
    """
    deduped = dedup_lines(packed(docs, doc_id=F.col("doc_id"), text=F.col("text")))
    text = F.col("text")
    is_unchanged = F.size("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length(text))
    filtered = deduped.filter(is_unchanged | (_word_count() >= MIN_WORDS))
    return unpack_columns(filtered, text=text, n_chars=n_chars)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of near-duplicates (five-word shingle similarity >= 80%).

    Texts with no words are never clustered. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample so that each source, including null, has its target share of words.

    A null text counts as zero words. Each duplicate row gets its own copy count.
    """
    docs_with_size = packed(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=_word_count()
    )
    weights = cyclic_weights(docs, SOURCE_WEIGHTS)
    return unpack_columns(
        explode_copies(mix_sources(docs_with_size, weights, TOTAL_SHARE, MAX_COPIES))
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with its token ids, and record whether they decode back to it.

    A null text has no tokens. Duplicate rows are preserved.
    """
    with default_settings(spark, SMALL_BATCH_CONF):
        codec = SentencePieceCodec(spark, resolve_tokenizer_path(PIECE_MODEL))
        return store(codec.encode(docs).drop("text"))


def _word_count() -> Column:
    return F.size(split_words(text_or_empty()))
