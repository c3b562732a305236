"""Outlier detection that scores each point by the distance to its k-th nearest neighbour.

``k`` defaults to 10. Points whose vector is not exactly 100 finite numbers are ignored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillwort.functions.arrays import euclidean_distance, is_finite_vector
from quillwort.models.scaling import coordinate_stats
from quillwort.operators.neighbours.outliers import OutlierSearch
from quillwort.sources.tables import TableSource, read_table

DIMENSIONS = 100


def point_outliers_top(
    spark: SparkSession, source: TableSource, *, k: int = 10, m: int = 5
) -> DataFrame:
    """Return the exact top ``m`` points by distance to their ``k``-th nearest neighbour."""
    return (
        OutlierSearch(_points(spark, source), k)
        .top(m)
        .withColumnRenamed("id", "point_id")
    )


def point_outlier_scores(
    spark: SparkSession, source: TableSource, *, k: int = 10
) -> DataFrame:
    """Compute each point's exact distance to its ``k``-th nearest neighbour."""
    return OutlierSearch(_points(spark, source), k).scores().toDF("point_id", "score")


def point_outlier_scores_approx(
    spark: SparkSession, source: TableSource, *, k: int = 10, m: int = 5
) -> DataFrame:
    """Compute a close upper bound on each point's outlier score, exact for the top ``m``."""
    estimates = OutlierSearch(_points(spark, source), k).estimates(exact_top=m)
    return estimates.toDF("point_id", "score_estimate")


def point_coordinate_stats(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute each dimension's sum, mean and stddev, to check whether a few dominate distances."""
    return coordinate_stats(_points(spark, source), "vec")


def point_centre_distances(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute each point's distance from the centroid, as a two-pass check for outliers."""
    points = _points(spark, source)
    centroid = (
        coordinate_stats(points, "vec").select("dim", "mean").toArrow().sort_by("dim")
    )
    distance = euclidean_distance("vec", F.lit(centroid["mean"].to_numpy()))
    return points.select(F.col("id").alias("point_id"), distance.alias("distance"))


def _points(spark: SparkSession, source: TableSource) -> DataFrame:
    points = read_table(spark, source, "points").filter(
        is_finite_vector("vec", DIMENSIONS)
    )
    return points.selectExpr("point_id AS id", "vec")
