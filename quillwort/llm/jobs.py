"""Jobs that apply each corpus operator to a full table in the ``sf_dir`` directory.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality)``,
``embeddings (vec_id, embedding)`` and ``conversations (conv_id, turn, role, text)``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.llm.chat_windows import format_windows
from quillwort.llm.columns import text_or_empty, split_words
from quillwort.llm.inputs import (
    PIECE_MODEL,
    WORD_TOKENIZER,
    read_corpus_table,
    read_documents,
    resolve_tokenizer_path,
)
from quillwort.llm.jaccard_join import jaccard_components
from quillwort.llm.licences import read_licences, scan_licences
from quillwort.llm.line_dedup import dedup_lines
from quillwort.llm.merkle_manifest import audit_copy, build_merkle_manifest, verify_copy
from quillwort.llm.minhash_sketches import MinHashScheme
from quillwort.llm.mixing import cyclic_weights, mix_sources
from quillwort.llm.near_duplicates import near_duplicate_groups
from quillwort.llm.quality_classifier import QualityClassifier
from quillwort.llm.quality_rules import (
    Measures,
    apply_rules,
    base_rules,
    standard_rules,
)
from quillwort.llm.sentence_pieces import SentencePieceCodec
from quillwort.llm.token_counts import (
    chars_within_budget,
    tokens_in_prefix,
    total_tokens,
    with_prefix_tokens,
)
from quillwort.llm.top_k_search import quantize, top_k_inner_products
from quillwort.llm.whitening import DistinctVectors, Whitening
from quillwort.plans.workspace import resolve_output_dir, store


def document_near_duplicates(
    spark: SparkSession, sf_dir: str, *, shingle_words: int = 2, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep in each group."""
    scheme = MinHashScheme(shingle_words, threshold)
    return near_duplicate_groups(read_documents(spark, sf_dir), scheme)


def document_licences(
    spark: SparkSession, sf_dir: str, *, licence_dir: str | None = None
) -> DataFrame:
    """Detect known licences that match a whole document, or one of its paragraphs or lines.

    If ``licence_dir`` is given, its files (one per licence) replace the built-in licences.
    """
    licences = read_licences(spark, licence_dir) if licence_dir else None
    return scan_licences(read_documents(spark, sf_dir), licences)


def document_quality_scores(
    spark: SparkSession,
    sf_dir: str,
    *,
    threshold: float = 0.3,
    max_examples: int = 20_000,
) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the labels."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    model = QualityClassifier.fit(
        docs, labels.selectExpr("doc_id", "quality label"), max_examples
    )
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's text metrics and whether it passes all quality rules."""
    metrics = Measures.of(text_or_empty())._asdict()
    with_metrics = (
        read_documents(spark, sf_dir).select("doc_id", "text").withColumns(metrics)
    )
    metric_cols = Measures(*map(F.col, metrics))
    too_short, repetitive = base_rules(metric_cols)
    return apply_rules(with_metrics, standard_rules(metric_cols)).select(
        "doc_id",
        *metrics,
        (too_short.rejects | repetitive.rejects).alias("base_failed"),
        F.col("rejected_by").isNull().alias("kept"),
    )


def embedding_top_matches(
    spark: SparkSession, sf_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top-k neighbours of every ``query_every``-th vector by quantized inner product."""
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding").alias("vector"))
    queries = vectors.filter(F.col("vec_id") % query_every == 0)
    return top_k_inner_products(queries, vectors, k, skip_self=True)


def document_mix(
    spark: SparkSession,
    sf_dir: str,
    *,
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    max_copies: int = 2,
) -> DataFrame:
    """Compute the words each document contributes to a mix, cycling ``weights`` over sources."""
    size = F.size(split_words(text_or_empty())).cast("long").alias("size")
    doc_sizes = store(read_documents(spark, sf_dir).select("doc_id", "source", size))
    mixed = mix_sources(
        doc_sizes, cyclic_weights(doc_sizes, weights), total_share, max_copies
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "rate",
        "copies",
    )


def conversation_windows(
    spark: SparkSession,
    sf_dir: str,
    *,
    budget: int = 1024,
    history_turns: int = 2,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Split conversations into training windows that fit a token budget, with loss masks."""
    codec = SentencePieceCodec(
        spark, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    turns = read_corpus_table(spark, sf_dir, "conversations")
    return format_windows(turns, codec.count, budget, history_turns)


def documents_without_repeated_lines(
    spark: SparkSession, sf_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and report which were removed."""
    return dedup_lines(
        read_documents(spark, sf_dir).select("doc_id", "text"), threshold
    )


def document_token_counts(
    spark: SparkSession,
    sf_dir: str,
    *,
    limit: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Compute each document's exact token count and how many characters fit within ``limit``."""
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    with_counts = with_prefix_tokens(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    )
    n_tokens = total_tokens(with_counts.prefix_tokens)
    return with_counts.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_tokens.alias("n_tokens"),
        (n_tokens > limit).alias("over_limit"),
        chars_within_budget(with_counts.prefix_tokens, limit).alias(
            "chars_within_limit"
        ),
    )


def documents_within_budget(
    spark: SparkSession,
    sf_dir: str,
    *,
    budget: int = 2048,
    tokenizer: str | None = None,
    counts: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Truncate each document to its longest prefix of at most ``budget`` tokens.

    The result also reports how much was truncated. The texts and their prefix token counts,
    computed with the ``tokenizer`` file, are saved to ``output``. Pass that directory as ``counts``
    in a later call to apply any budget with a plain scan and no other input. Null texts and
    duplicate rows are preserved.
    """
    if counts is None:
        counts = resolve_output_dir(spark, output, "prefix-counts")
        docs = read_documents(spark, sf_dir).select("doc_id", "text")
        store(
            with_prefix_tokens(
                docs, tokenizer or resolve_tokenizer_path(WORD_TOKENIZER)
            ),
            counts,
        )
    prefix_tokens = F.col("prefix_tokens")
    n_chars = F.col("n_chars")
    with_cutoff = spark.read.parquet(counts).withColumn(
        "n_chars", chars_within_budget(prefix_tokens, budget)
    )
    return with_cutoff.select(
        "doc_id",
        F.left("text", n_chars.cast("int")).alias("text"),
        tokens_in_prefix(prefix_tokens, n_chars).alias("n_tokens"),
        total_tokens(prefix_tokens).alias("n_tokens_uncut"),
        (F.size(prefix_tokens) - 1 - n_chars).alias("n_chars_cut"),
    )


def document_pieces(
    spark: SparkSession, sf_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode back to its text."""
    codec = SentencePieceCodec(
        spark, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )
    encoded = codec.encode(read_documents(spark, sf_dir).select("doc_id", "text"))
    return encoded.select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), "round_trip"
    )


def document_jaccard_components(
    spark: SparkSession, sf_dir: str, *, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Assign each document to a connected component using an exact Jaccard join on word n-grams."""
    return jaccard_components(read_documents(spark, sf_dir), shingle_words, threshold)


def document_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's Merkle leaf and its inclusion proof against the table's root."""
    return build_merkle_manifest(read_corpus_table(spark, sf_dir, "documents"))


def document_copy_audit(
    spark: SparkSession, sf_dir: str, *, copy_dir: str
) -> DataFrame:
    """Check by Merkle proof whether each document was copied to ``copy_dir`` unchanged."""
    docs, copied_docs = (
        read_corpus_table(spark, path, "documents") for path in (sf_dir, copy_dir)
    )
    return audit_copy(docs, copied_docs)


def document_verification(
    spark: SparkSession, sf_dir: str, *, manifest: str, root: str
) -> DataFrame:
    """Classify documents as intact, altered, missing or added, given a saved manifest and root."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return verify_copy(spark.read.parquet(manifest), docs, root)


def whitened_embeddings(
    spark: SparkSession,
    sf_dir: str,
    *,
    n_components: int = 16,
    count_copies: bool = False,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Whiten the embeddings with a saved ``model``, or fit a new one and save it to ``output``.

    Tables whitened with the same model share a vector space, so their vectors are comparable.
    """
    embeddings = read_corpus_table(spark, sf_dir, "embeddings")
    if model is None:
        model = resolve_output_dir(spark, output, "whitening")
        vectors = DistinctVectors(embeddings, "embedding")
        Whitening.fit(vectors, n_components, count_copies).save(spark, model)
    return Whitening.load(spark, model).apply(embeddings, "embedding")


def embedding_whitened_components(
    spark: SparkSession,
    sf_dir: str,
    *,
    n_components: int = 16,
    scale: int = 64,
    offset: int = 1_000_000,
) -> DataFrame:
    """Return each embedding's leading whitened components, fitted on the ``n`` distinct vectors.

    Entries are first quantized to ``floor(scale * entry) + offset``, which must fit in a long.
    ``deviation`` is n^2 times a vector's squared distance from the mean; it is exact, or null if it
    overflows a long. ``explained`` is a component's explained variance ratio, and
    ``identity_error`` measures how far the whitened covariance is from the identity matrix.
    """
    embeddings = read_corpus_table(spark, sf_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    quantized = F.transform(quantize("embedding", scale), lambda x: x + offset)
    vectors = DistinctVectors(embeddings, quantized, fill=offset)
    model = Whitening.fit(vectors, n_components)
    n, deviation = _exact_squared_deviation(vectors.table)
    results = store(
        model.transform(vectors.table).select("digest", deviation, "whitened")
    )
    explained = F.lit(model.explained.tolist()).cast("array<double>")
    joined = vectors.join_back(results)
    return joined.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        explained[F.col("pos")].alias("explained"),
        F.lit(model.identity_error(results, F.lit(1))).alias("identity_error"),
    )


def _exact_squared_deviation(vectors: DataFrame) -> tuple[int, Column]:
    """Return the row count n and a column that sums (n x - S)^2 over each integer ``vector``.

    Here x is an entry of the vector and S is the sum of that dimension over all rows.
    """
    entries = vectors.select(F.posexplode("vector"))
    totals = entries.groupBy("pos").agg(
        F.count("*"), F.sum(F.col("col").cast("decimal(38)"))
    )
    totals = sorted(totals.collect())
    n = totals[0][1] if totals else 0
    # With S = n m + r, the difference is n (x - m) - r, which overflows only if its square does.
    divmods = [divmod(int(total), n) for _, _, total in totals]
    quotient, remainder = (
        F.lit([pair[i] for pair in divmods]).cast("array<long>") for i in (0, 1)
    )

    def squared_diff(x: Column, i: Column) -> Column:
        diff = F.try_subtract(
            F.try_multiply(F.try_subtract(x, quotient[i]), F.lit(n)), remainder[i]
        )
        return F.try_multiply(diff, diff)

    squares = F.transform("vector", squared_diff)
    total = F.aggregate(
        squares, F.lit(0).cast("long"), lambda acc, x: F.try_add(acc, x)
    )
    return n, total.alias("deviation")
