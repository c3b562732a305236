"""Binary classification metrics. A metric with a zero denominator is null."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Confusion matrix cells as (true label, predicted label), and the metrics derived from them.
OUTCOMES = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
METRIC_EXPRESSIONS = {
    "f1": "try_divide(2 * tp, 2 * tp + fp + fn)",
    "accuracy": "try_divide(tp + tn, tp + fp + tn + fn)",
    "precision": "try_divide(tp, tp + fp)",
    "recall": "try_divide(tp, tp + fn)",
}


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Aggregate ``label`` and ``predicted`` into one row of ``tp``, ``fp``, ``tn`` and ``fn``."""
    return predictions.agg(*_confusion_count_columns("predicted"))


def threshold_sweep(scored_df: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Compute confusion counts per threshold in one pass; ``margin > threshold`` predicts 1."""
    rows = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            *_confusion_count_columns(f"int(margin > {float(threshold)!r}D)"),
        )
        for threshold in thresholds
    ]
    return scored_df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def with_metrics(
    counts: DataFrame, metric_names: Sequence[str] = tuple(METRIC_EXPRESSIONS)
) -> DataFrame:
    """Add metric columns to confusion counts: by default F1, accuracy, precision and recall."""
    return counts.withColumns(
        {name: F.expr(METRIC_EXPRESSIONS[name]) for name in metric_names}
    )


def _confusion_count_columns(prediction_expr: str) -> list[Column]:
    return [
        F.expr(
            f"count_if(label = {actual} AND {prediction_expr} = {predicted}) AS {name}"
        )
        for name, (actual, predicted) in OUTCOMES.items()
    ]
