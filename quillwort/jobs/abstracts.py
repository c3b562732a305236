"""TF-IDF vectorization and k-nearest-neighbour (k-NN) classification of abstracts.

The vocabulary and document frequencies are fitted on the abstracts only. An abstract's category
is its id up to the first slash. Each line of the ``queries`` corpus is a text to classify.

The k-NN jobs refit the vectors unless ``model`` points to the ``output`` of ``abstract_tfidf``
or the ``index`` of ``abstract_index_maintenance``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.functions.text import relative_frequencies, words
from quillwort.jobs.corpora import corpus_lines, documents
from quillwort.models.tfidf import DICTIONARY_SIZE, TfidfModel
from quillwort.models.tfidf_index import TfidfIndex
from quillwort.operators.cooccurrence import top_cooccurring_words
from quillwort.operators.neighbours.documents import (
    majority_vote,
    nearest_documents,
    all_nearest_neighbours,
    approximate_nearest_documents,
    vote_tallies,
)
from quillwort.operators.ranking import top_k
from quillwort.plans.sizing import create_df_from_columns
from quillwort.plans.skew import lookup_join
from quillwort.plans.workspace import materialize, resolve_output_dir, store
from quillwort.sources.tables import TableSource, read_table

# Default changes for a new index: the category added after the initial load, and the one deleted.
LATE_CATEGORY = "Velmitis"
WITHDRAWN_CATEGORY = "TZ"

Ids = Sequence[str] | DataFrame


def abstract_idf(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the document frequency and inverse document frequency of each vocabulary word."""
    return TfidfModel.fit(_read_abstracts(spark, source)).dictionary.select(
        "word", "idx", "df", "idf"
    )


def abstract_term_frequencies(
    spark: SparkSession, source: TableSource, *, doc_id: str | None = None
) -> DataFrame:
    """Return vocabulary word counts and term frequencies for all abstracts or one ``doc_id``."""
    abstracts_df = _read_abstracts(spark, source)
    return (
        TfidfModel.fit(abstracts_df).entries(_only(abstracts_df, doc_id)).drop("tfidf")
    )


def abstract_tfidf(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    doc_id: str | None = None,
) -> DataFrame:
    """Write the abstracts' TF-IDF vectors and the fitted vocabulary under ``output``.

    Returns one row per vector entry, optionally filtered by ``doc_id``.
    """
    abstracts_df = _read_abstracts(spark, source)
    output = resolve_output_dir(spark, output, "tfidf")
    model = TfidfModel.fit(abstracts_df)
    model.dictionary.write.parquet(f"{output}/dictionary")
    vectors_df = _only(store(model.vectors(abstracts_df), f"{output}/vectors"), doc_id)
    entries_expr = "inline(arrays_zip(indices, weights)) AS (idx, tfidf)"
    return vectors_df.selectExpr("line_id", "doc_id", entries_expr)


def abstract_lookup_by_id(
    spark: SparkSession, source: TableSource, *, doc_ids: Sequence[str] | None = None
) -> DataFrame:
    """Look up abstracts' words, counts and TF-IDF weights as arrays in vocabulary order.

    Ids must match exactly and default to the minimum id in each category. Abstracts that share an
    id are returned as separate rows, and those with no vocabulary words have empty arrays.
    """
    abstracts_df = _read_abstracts(spark, source)
    if doc_ids is None:
        ids_df = abstracts_df.groupBy(_extract_category("doc_id")).agg(
            F.min("doc_id").alias("doc_id")
        )
    else:
        ids_df = _to_id_df(spark, doc_ids).distinct()
    matched_df = store(
        lookup_join(abstracts_df, store(ids_df.select("doc_id")), "doc_id", "left_semi")
    )
    return _collect_term_lists(TfidfModel.fit(abstracts_df), matched_df)


def abstract_index_maintenance(
    spark: SparkSession,
    source: TableSource,
    *,
    index: str | None = None,
    added: TableSource | None = None,
    withdrawn: Ids | None = None,
    doc_ids: Ids | None = None,
) -> DataFrame:
    """Apply inserts and deletes to a persisted TF-IDF index, then look up abstracts in it.

    ``added`` is a source of new lines, and ``withdrawn`` holds the ids to delete. The result
    matches :func:`abstract_lookup_by_id` for ``doc_ids`` (all by default) after refitting on the
    indexed documents. An existing ``index`` receives only the specified changes, and ``source`` is
    not read. A new index is initialized from ``source``; if no changes are specified, one category
    is held out and added incrementally, and another is deleted.
    """
    tfidf_index = TfidfIndex(spark, resolve_output_dir(spark, index, "index"))
    added_df = None if added is None else _read_abstracts(spark, added)
    if not tfidf_index.exists:
        initial_df = _read_abstracts(spark, source)
        category = _extract_category("doc_id")
        if added is None and withdrawn is None:
            added_df = initial_df.filter(category == LATE_CATEGORY)
            withdrawn = initial_df.filter(category == WITHDRAWN_CATEGORY)
            doc_ids = initial_df if doc_ids is None else doc_ids
            initial_df = initial_df.filter(category != LATE_CATEGORY)
        tfidf_index = tfidf_index.add(initial_df)
    tfidf_index = tfidf_index if added_df is None else tfidf_index.add(added_df)
    tfidf_index = (
        tfidf_index
        if withdrawn is None
        else tfidf_index.withdraw(_to_id_df(spark, withdrawn))
    )
    ids_df = None if doc_ids is None else _to_id_df(spark, doc_ids)
    return _collect_term_lists(tfidf_index.model, tfidf_index.documents(ids_df))


def query_tfidf(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute the queries' TF-IDF weights using the vocabulary fitted on the abstracts."""
    entries_df = TfidfModel.fit(_read_abstracts(spark, source)).entries(
        _load_queries(spark, source)
    )
    return entries_df.selectExpr("id AS query_id", "idx", "word", "tfidf")


def abstract_word_frequency_maps(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each abstract's bag of words: its distinct words and their relative frequencies."""
    frequencies = relative_frequencies("words").alias("frequencies")
    frequencies_df = _read_abstracts(spark, source).select("line_id", frequencies)
    return frequencies_df.select(
        "line_id", F.map_keys("frequencies").alias("distinct_words"), "frequencies"
    )


def abstract_word_partners(
    spark: SparkSession, source: TableSource, *, k: int = 10
) -> DataFrame:
    """For each vocabulary word, return the ``k`` words it co-occurs with in the most abstracts."""
    abstracts_df = _read_abstracts(spark, source)
    # Reindex the vocabulary alphabetically so that ties broken by index are in alphabetical order.
    vocab_df = top_k(TfidfModel.fit(abstracts_df).dictionary, ["word"], DICTIONARY_SIZE)
    vocab_df = materialize(vocab_df.selectExpr("word", "rank_no - 1 AS idx"))
    return (
        top_cooccurring_words(TfidfModel(vocab_df).counts(abstracts_df), "indices", k)
        .join(F.broadcast(vocab_df.toDF("word", "word_a")), "word_a")
        .join(F.broadcast(vocab_df.toDF("partner", "word_b")), "word_b")
        .select("word", "rank_no", "partner", "n_docs")
    )


def abstract_knn_search(
    spark: SparkSession,
    source: TableSource,
    *,
    k: int = 10,
    texts: DataFrame | None = None,
    model: str | None = None,
) -> DataFrame:
    """Find the ``k`` nearest abstracts to each query, or each row of ``texts (query_id, text)``."""
    neighbours_df = nearest_documents(
        *_load_query_and_abstract_vectors(spark, source, texts, model), k
    )
    return neighbours_df.selectExpr(
        "query AS query_id", "rank_no", "name AS doc_id", "distance"
    )


def abstract_knn_search_approx(
    spark: SparkSession,
    source: TableSource,
    *,
    k: int = 10,
    texts: DataFrame | None = None,
    model: str | None = None,
) -> DataFrame:
    """Find the approximate ``k`` nearest abstracts to each query, at a bounded cost per query."""
    neighbours_df = approximate_nearest_documents(
        *_load_query_and_abstract_vectors(spark, source, texts, model), k
    )
    return neighbours_df.selectExpr(
        "query AS query_id", "rank_no", "id AS doc_line_id", "distance"
    )


def abstract_knn_classify(
    spark: SparkSession,
    source: TableSource,
    *,
    k: int = 10,
    texts: DataFrame | None = None,
    model: str | None = None,
) -> DataFrame:
    """Classify each query, or each row of ``texts (query_id, text)``, by k-NN majority vote."""
    neighbours_df = nearest_documents(
        *_load_query_and_abstract_vectors(spark, source, texts, model), k
    )
    labelled_df = neighbours_df.withColumn("category", _extract_category("name"))
    return majority_vote(labelled_df, "category").withColumnRenamed("query", "query_id")


def abstract_stored_index_votes(
    spark: SparkSession,
    source: TableSource,
    *,
    k: int = 10,
    texts: DataFrame | None = None,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return the vote count and nearest abstract per query and category, from persisted vectors.

    If no ``model`` is given, the vectors are first fitted and written under ``output``. A query's
    ``chosen`` category matches the prediction of :func:`abstract_knn_classify`.
    """
    if not model:
        model = resolve_output_dir(spark, output, "tfidf")
        abstract_tfidf(spark, source, output=model)
    neighbours_df = nearest_documents(
        *_load_query_and_abstract_vectors(spark, source, texts, model), k
    )
    vote_counts_df = vote_tallies(
        neighbours_df.withColumn("category", _extract_category("name")), "category"
    )
    return vote_counts_df.withColumnsRenamed(
        {"query": "query_id", "name": "nearest_doc_id", "distance": "nearest_distance"}
    )


def abstract_knn_leave_one_out(
    spark: SparkSession, source: TableSource, *, k: int = 10, model: str | None = None
) -> DataFrame:
    """Run leave-one-out cross-validation on the abstracts and return the confusion matrix."""
    predictions_df = majority_vote(
        _leave_one_out_neighbours(spark, source, k, model), "predicted", ["category"]
    )
    return predictions_df.groupBy("category", "predicted").agg(
        F.count("*").alias("n_docs")
    )


def abstract_knn_accuracy_by_k(
    spark: SparkSession,
    source: TableSource,
    *,
    max_k: int = 20,
    model: str | None = None,
) -> DataFrame:
    """Tune ``k`` by computing leave-one-out accuracy for each value up to ``max_k``.

    All values of ``k`` share a single neighbour search.
    """
    neighbours_df = _leave_one_out_neighbours(spark, source, max_k, model)
    votes_df = neighbours_df.withColumn(
        "k", F.explode(F.sequence("rank_no", F.lit(max_k)))
    )
    predictions_by_k = majority_vote(votes_df, "predicted", ["category", "k"]).groupBy(
        "k"
    )
    return predictions_by_k.agg(F.expr("avg(int(predicted = category)) AS accuracy"))


def _leave_one_out_neighbours(
    spark: SparkSession, source: TableSource, k: int, model: str | None
) -> DataFrame:
    """Return each abstract's ``k`` nearest neighbours, excluding itself.

    ``category`` is the abstract's true label and ``predicted`` is the neighbour's label.
    """
    _, vectors_df = _load_or_fit_tfidf(spark, source, model)
    vectors_df = vectors_df if model else store(vectors_df)
    neighbours_df = all_nearest_neighbours(vectors_df, k)
    labels_df = vectors_df.select(
        F.col("id").alias("query"), _extract_category("name").alias("category")
    )
    return neighbours_df.withColumn("predicted", _extract_category("name")).join(
        labels_df, "query"
    )


def _read_abstracts(spark: SparkSession, source: TableSource) -> DataFrame:
    lines_df = read_table(spark, source, "corpus_lines", corpus="abstracts")
    return documents(lines_df, "abstracts").select("line_id", "doc_id", "words")


def _load_queries(
    spark: SparkSession, source: TableSource, texts: DataFrame | None = None
) -> DataFrame:
    if texts is None:
        lines_df = corpus_lines(
            read_table(spark, source, "corpus_lines", corpus="queries"), "queries"
        )
        texts = lines_df.selectExpr("line_id AS query_id", "line AS text")
    return texts.select(
        F.col("query_id").cast("bigint").alias("id"), words("text").alias("words")
    )


def _load_query_and_abstract_vectors(
    spark: SparkSession, source: TableSource, texts: DataFrame | None, model: str | None
) -> tuple[DataFrame, DataFrame]:
    tfidf_model, vectors_df = _load_or_fit_tfidf(spark, source, model)
    return tfidf_model.vectors(_load_queries(spark, source, texts)), vectors_df


def _load_or_fit_tfidf(
    spark: SparkSession, source: TableSource, model: str | None
) -> tuple[TfidfModel, DataFrame]:
    """Load the TF-IDF model and abstract vectors from ``model``, or fit them if it is not set."""
    if model and (index := TfidfIndex(spark, model)).exists:
        tfidf_model = index.model
        vectors_df = index.model.vectors(index.documents())
    elif model:
        tfidf_model = TfidfModel(spark.read.parquet(f"{model}/dictionary"))
        vectors_df = spark.read.parquet(f"{model}/vectors")
    else:
        tfidf_model = TfidfModel.fit(abstracts_df := _read_abstracts(spark, source))
        vectors_df = tfidf_model.vectors(abstracts_df)
    return tfidf_model, vectors_df.toDF("id", "name", "indices", "weights")


def _collect_term_lists(model: TfidfModel, abstracts_df: DataFrame) -> DataFrame:
    array_exprs = (
        "indices indexes",
        "words",
        "cast(counts AS array<bigint>) counts",
        "weights tfidf",
    )
    return model.spelled_out(abstracts_df).selectExpr("line_id", "doc_id", *array_exprs)


def _to_id_df(spark: SparkSession, ids: Ids) -> DataFrame:
    return (
        ids
        if isinstance(ids, DataFrame)
        else create_df_from_columns(spark, "doc_id string", ids)
    )


def _only(abstracts_df: DataFrame, doc_id: str | None) -> DataFrame:
    return (
        abstracts_df
        if doc_id is None
        else abstracts_df.filter(F.col("doc_id") == doc_id)
    )


def _extract_category(id_col: str) -> Column:
    return F.substring_index(id_col, "/", 1)
