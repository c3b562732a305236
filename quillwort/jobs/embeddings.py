"""Logistic regression jobs that predict label parity (odd or even) from dense embeddings.

Rows with a null label, or whose embedding is not exactly 64 finite numbers, are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.functions.arrays import is_finite_vector
from quillwort.models.dense_logistic import fit_by_gradient_descent, fit_by_newton
from quillwort.models.descent import GradientDescent
from quillwort.plans.sizing import create_df_from_rows
from quillwort.plans.workspace import resolve_output_dir
from quillwort.sources.filesystem import HadoopDirectory
from quillwort.sources.tables import TableSource, read_table

DIMENSIONS = 64
PENALTY = 0.5
TOLERANCE = 1e-9


def embedding_newton_fit(
    spark: SparkSession,
    source: TableSource,
    *,
    output: str | None = None,
    penalty: float = PENALTY
) -> DataFrame:
    """Fit the weights by Newton steps; ``<output>/objectives.json`` reports every step."""
    weights, objectives = fit_by_newton(
        _read_examples(spark, source), DIMENSIONS, penalty, TOLERANCE
    )
    HadoopDirectory(spark, resolve_output_dir(spark, output, "newton")).write_json(
        "objectives.json", objectives
    )
    rows = (
        [(*indexed_weight, objectives[-1]) for indexed_weight in enumerate(weights)]
        if objectives
        else []
    )
    return create_df_from_rows(spark, "dim int, weight double, objective double", rows)


def embedding_predictions(
    spark: SparkSession, source: TableSource, *, penalty: float = PENALTY
) -> DataFrame:
    """Fit the model and score each embedding. A high loss suggests a mislabeled row."""
    examples = _read_examples(spark, source)
    return (
        fit_by_newton(examples, DIMENSIONS, penalty, TOLERANCE)
        .score(examples)
        .drop("features")
    )


def embedding_optimizers_compare(
    spark: SparkSession,
    source: TableSource,
    *,
    penalty: float = PENALTY,
    rate: float = 1.0
) -> DataFrame:
    """Return the objective per iteration to compare Newton's method with gradient descent."""
    examples = _read_examples(spark, source)
    models = {
        "newton": fit_by_newton(examples, DIMENSIONS, penalty, TOLERANCE),
        "descent": fit_by_gradient_descent(
            examples, DIMENSIONS, GradientDescent(rate, TOLERANCE, penalty)
        ),
    }
    rows = [
        (method, *step)
        for method, model in models.items()
        for step in enumerate(model.objectives)
    ]
    return create_df_from_rows(
        spark, "method string, steps_taken int, objective double", rows
    )


def _read_examples(spark: SparkSession, source: TableSource) -> DataFrame:
    is_valid = F.col("label").isNotNull() & is_finite_vector("embedding", DIMENSIONS)
    valid_df = read_table(spark, source, "embeddings").filter(is_valid)
    return valid_df.selectExpr("vec_id", "embedding AS features", "label & 1 AS label")
