"""Jobs that train a text classifier on one corpus of study summaries and evaluate it on another.

A summary is labelled positive if its id starts with 1. The ``test`` corpus never influences the
dictionary, the scaling or the weights. ``descent`` collects the hyperparameters ``rate``,
``tolerance``, ``penalty`` and ``max_epochs``; see :class:`quillwort.models.descent.GradientDescent`.
Passing an ``output`` of ``study_logreg_resume`` as ``model`` loads that model instead of training.
"""

from collections.abc import Sequence
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.jobs.corpora import documents
from quillwort.models.cross_validation import cross_validate
from quillwort.models.descent import GradientDescent, EpochStats
from quillwort.models.metrics import confusion_counts, threshold_sweep, with_metrics
from quillwort.models.scaling import feature_stats, standardize
from quillwort.models.text_classifier import TextClassifier, train_classifier
from quillwort.models.tfidf import TfidfModel
from quillwort.operators.ranking import top_k
from quillwort.plans.concurrency import map_concurrently
from quillwort.plans.sizing import create_df_from_rows
from quillwort.plans.workspace import materialize, resolve_output_dir, store
from quillwort.sources.filesystem import CommitLog, HadoopDirectory
from quillwort.sources.reports import write_report
from quillwort.sources.tables import (
    SCHEMAS,
    TableSource,
    is_raw_text,
    read_table,
    read_table_stream,
)
from quillwort.streaming.sinks import append_stream
from quillwort.streaming.text_files import append_text_files

# A prediction is positive when the raw margin (not the probability) exceeds this threshold.
THRESHOLD = 6
WORDS_OF_INTEREST = ("applicant", "and", "attack", "protein", "car")

_EPOCHS = "epoch int, loss double, rate double"


def study_dictionary_lookup(
    spark: SparkSession,
    source: TableSource,
    *,
    words: Sequence[str] = WORDS_OF_INTEREST,
) -> DataFrame:
    """Return each given word's frequency rank in the training dictionary, or -1 if absent."""
    return TfidfModel.fit(_read_studies(spark, source, "train")).lookup(words)


def study_feature_stats(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the sum, mean and standard deviation of each TF-IDF feature on the training set."""
    _, stats = _fit_features_and_stats(spark, source)
    return stats.select("word", "idx", "total", "mean", "scale")


def study_standardized_features(spark: SparkSession, source: TableSource) -> DataFrame:
    """Standardize the test features using the training mean and standard deviation."""
    tfidf_model, stats = _fit_features_and_stats(spark, source)
    entries = tfidf_model.entries(
        _read_studies(spark, source, "test").select("line_id", "words")
    )
    return standardize(entries, stats).select("line_id", "word", "z", "z_absent")


def study_logreg_weights(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    **descent: float,
) -> DataFrame:
    """Train the classifier, log losses to ``<output>/epochs.json`` and return the word weights."""
    classifier, epochs = train_classifier(
        _read_studies(spark, source, "train"), GradientDescent(**descent)
    )
    report_dir = HadoopDirectory(spark, resolve_output_dir(spark, output, "classifier"))
    report_dir.write_json("epochs.json", [epoch._asdict() for epoch in epochs])
    return classifier.table.select("word", "weight")


def study_logreg_resume(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    **descent: float,
) -> DataFrame:
    """Train with checkpointing and return the loss and learning rate of each epoch.

    Rerunning with the same ``output`` resumes after the last checkpointed epoch. The final model,
    including its dictionary and scaling, is saved under ``<output>/model``.
    """
    epochs = _train_and_save(
        spark, source, resolve_output_dir(spark, output, "classifier"), descent
    )
    return create_df_from_rows(spark, _EPOCHS, epochs)


def study_top_weighted_words(
    spark: SparkSession,
    source: TableSource,
    *,
    k: int = 50,
    model: str | None = None,
    **descent: float,
) -> DataFrame:
    """Return the ``k`` words with the highest weights for the positive class."""
    return _top_words(_load_or_train_classifier(spark, source, model, descent), k)


def study_predictions(
    spark: SparkSession,
    source: TableSource,
    *,
    threshold: float = THRESHOLD,
    model: str | None = None,
    **descent: float,
) -> DataFrame:
    """Return the margin and prediction for each test document."""
    test = _read_studies(spark, source, "test").drop("text")
    return _load_or_train_classifier(spark, source, model, descent).score(
        test, threshold
    )


def study_false_positives(
    spark: SparkSession,
    source: TableSource,
    *,
    k: int = 3,
    model: str | None = None,
    **settings: float,
) -> DataFrame:
    """Return the first ``k`` false positives in the test set by id, with their text."""
    predictions = study_predictions(spark, source, model=model, **settings)
    return _false_positives(predictions, _read_studies(spark, source, "test"), k)


def study_threshold_sweep(
    spark: SparkSession,
    source: TableSource,
    *,
    thresholds: Sequence[int] = range(21),
    model: str | None = None,
    **descent: float,
) -> DataFrame:
    """Return the confusion counts and F1 score for each candidate threshold."""
    counts = threshold_sweep(
        study_predictions(spark, source, model=model, **descent), thresholds
    )
    return with_metrics(counts, ["f1"])


def study_classifier_evaluate(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    threshold: float = THRESHOLD,
    **descent: float,
) -> DataFrame:
    """Train the classifier and evaluate it on the test set.

    Writes four reports under ``output``: the ranks of the words of interest, the loss per epoch,
    the 50 highest-weighted words, and three false positives.
    """
    output, test = resolve_output_dir(spark, output, "evaluation"), _read_studies(
        spark, source, "test"
    )
    classifier, epochs = train_classifier(
        _read_studies(spark, source, "train"), GradientDescent(**descent)
    )
    predictions = materialize(classifier.score(test.drop("text"), threshold))
    reports = {
        "word_ranks": classifier.features.lookup(WORDS_OF_INTEREST),
        "epochs": create_df_from_rows(spark, _EPOCHS, epochs),
        "top_words": _top_words(classifier, 50),
        "false_positives": _false_positives(predictions, test, 3),
    }

    def save_report(name: str) -> None:
        write_report(reports[name], f"{output}/{name}", reports[name].columns[:1])

    map_concurrently(spark, save_report, reports)
    return with_metrics(confusion_counts(predictions))


def study_penalty_cross_validation(
    spark: SparkSession,
    source: TableSource,
    *,
    penalties: Sequence[float] = (0, 0.5, 50, 5000),
    folds: int = 5,
    **descent: float,
) -> DataFrame:
    """Select the regularization penalty by cross-validation on the training set.

    A document's fold is the sum of its id's code points modulo ``folds``, so duplicates share a
    fold. Penalties must be multiples of 0.1. Returns one row per penalty and fold, skipping folds
    that are empty or contain every document. ``chosen`` marks the penalty with the lowest mean loss
    per held-out document; ties go to the smaller penalty.
    """
    if folds < 2 or any(
        penalty < 0 or round(penalty, 1) != penalty for penalty in penalties
    ):
        raise ValueError(
            "give at least two folds, and penalties in whole tenths from 0 up"
        )
    id_chars = F.regexp_extract_all("doc_id", F.lit("(?s)."), 0)
    fold = F.aggregate(
        id_chars, F.lit(0), lambda acc, char: (acc + F.ascii(char)) % folds
    )
    candidates = [
        GradientDescent(**descent, penalty=float(penalty))
        for penalty in sorted(set(penalties))
    ]
    results = cross_validate(
        _read_studies(spark, source, "train").withColumn("fold", fold), candidates
    )

    def mean_loss(candidate: GradientDescent) -> float:
        fold_results = [result for result in results if result.descent == candidate]
        return round(
            fmean(
                [result.loss for result in fold_results],
                [result.n_docs for result in fold_results],
            ),
            6,
        )

    best = min(candidates, key=mean_loss) if results else None
    rows = [
        (candidate.penalty, *fold_stats, candidate == best)
        for candidate, *fold_stats in results
    ]
    schema = (
        "penalty double, fold int, n_docs bigint, heldout_loss double, chosen boolean"
    )
    report = create_df_from_rows(spark, schema, sorted(rows))
    return report.withColumn("penalty", F.col("penalty").cast("decimal(10,1)"))


def study_saved_model_screening(
    spark: SparkSession,
    source: TableSource,
    *,
    model: str | None = None,
    output: str | None = None,
    corpora: Sequence[str] = ("test", "abstracts", "news"),
    threshold: float = THRESHOLD,
    **descent: float,
) -> DataFrame:
    """Score whole collections with a saved classifier, into the table ``<output>/predictions``.

    Without a ``model``, one is first trained and saved, and ``output`` can serve as one later.
    """
    if not corpora:
        raise ValueError("name at least one collection to screen")
    output = resolve_output_dir(spark, output, "screening")
    if not model:
        classifier, epochs = train_classifier(
            _read_studies(spark, source, "train"), GradientDescent(**descent)
        )
        CommitLog(spark, f"{output}/model").commit_table(len(epochs), classifier.table)
        model, descent = output, {}
    corpus_dfs = (
        documents(read_table(spark, source, "corpus_lines", corpus=corpus), corpus)
        for corpus in dict.fromkeys(corpora)
    )
    docs_df = reduce(DataFrame.union, corpus_dfs).select(
        "line_id", "corpus", "doc_id", "words"
    )
    predictions = _load_or_train_classifier(spark, source, model, descent).score(
        docs_df, threshold
    )
    return store(predictions, f"{output}/predictions")


def study_stream_scoring(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    threshold: float = THRESHOLD,
    **descent: float,
) -> DataFrame:
    """Score a stream of test documents, training first only if ``output`` has no saved model.

    Rerunning with the same ``output`` processes only new files.
    """
    output = resolve_output_dir(spark, output, "scoring")
    model_log = CommitLog(spark, f"{output}/model")
    if not model_log.latest():
        _train_and_save(spark, source, output, descent)
    classifier = TextClassifier(model_log.latest_table())

    def score(lines: DataFrame) -> DataFrame:
        return classifier.score(
            _parse_labelled_documents(lines, "test").drop("text"), threshold
        )

    if is_raw_text(spark, source, "corpus_lines"):
        schema = score(
            create_df_from_rows(spark, SCHEMAS["corpus_lines"], [])
        ).schema.toDDL()
        return append_text_files(spark, source, "corpus_lines", score, schema, output)
    return append_stream(
        score(read_table_stream(spark, source, "corpus_lines")), output
    )


def _read_studies(spark: SparkSession, source: TableSource, corpus: str) -> DataFrame:
    return _parse_labelled_documents(
        read_table(spark, source, "corpus_lines", corpus=corpus), corpus
    )


def _parse_labelled_documents(lines: DataFrame, corpus: str) -> DataFrame:
    label = F.col("doc_id").startswith("1").cast("int").alias("label")
    return documents(lines, corpus).select("line_id", "doc_id", label, "text", "words")


def _fit_features_and_stats(
    spark: SparkSession, source: TableSource
) -> tuple[TfidfModel, DataFrame]:
    train = _read_studies(spark, source, "train").select("words")
    tfidf_model = TfidfModel.fit(train)
    return tfidf_model, feature_stats(
        tfidf_model.dictionary, tfidf_model.entries(train)
    )


def _load_or_train_classifier(
    spark: SparkSession,
    source: TableSource,
    model: str | None,
    descent: dict[str, float],
) -> TextClassifier:
    if model:
        model_df = CommitLog(spark, f"{model}/model").latest_table()
        if model_df is None or descent:
            raise ValueError(
                f"{model} must hold a finished model, which cannot be trained further"
            )
        return TextClassifier(model_df)
    classifier, _ = train_classifier(
        _read_studies(spark, source, "train"), GradientDescent(**descent)
    )
    return classifier


def _train_and_save(
    spark: SparkSession, source: TableSource, output: str, descent: dict[str, float]
) -> list[EpochStats]:
    train = _read_studies(spark, source, "train")
    classifier, epochs = train_classifier(
        train, GradientDescent(**descent), f"{output}/training"
    )
    CommitLog(spark, f"{output}/model").commit_table(len(epochs), classifier.table)
    return epochs


def _top_words(classifier: TextClassifier, k: int) -> DataFrame:
    weights = classifier.table.select("word", "weight")
    return top_k(weights, [F.round("weight", 6).desc(), "word"], k)


def _false_positives(predictions: DataFrame, test: DataFrame, k: int) -> DataFrame:
    sample_df = top_k(
        predictions.filter("label = 0 AND predicted = 1"), ["doc_id", "line_id"], k
    )
    # Collect the ids as literals so the filter is pushed down and only these lines are reparsed.
    sample_table = sample_df.toArrow()
    texts = test.filter(
        F.col("line_id").isin(sample_table["line_id"].to_pylist())
    ).select("line_id", "text")
    joined_df = texts.join(
        F.broadcast(test.sparkSession.createDataFrame(sample_table)), "line_id"
    )
    return joined_df.select("rank_no", "line_id", "doc_id", "margin", "text")
