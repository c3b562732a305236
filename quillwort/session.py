"""Build a Spark session with this library's recommended config. Any other session works too."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up unreferenced checkpoints, such as those of earlier iterations.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every Column operation dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs plan many small queries, so keep explain output short and cache generated code.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM's case mappings are sufficient here, and loading ICU's takes seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
    # No job adds session-scoped classes, and looking them up slows every codegen compilation.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("quillwort").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
