"""Build a Spark session with the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Row-level joins rely on adaptive query execution to split partitions skewed by a very large subject.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketch aggregates have thousands of small groups; the default of 128 triggers sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192",
    # Multi-step jobs exceed the default codegen cache size of 100 classes, and iterative jobs reuse theirs.
    # Omitting the stage ID from class names lets an identical stage in a later plan reuse the cached class.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Each application has one session, so executors can skip the remote lookup of each class in generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "cohortloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override ``DEFAULT_SPARK_CONF``; neither affects job results."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
