"""SparkSession builder and default configuration for the library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Joins on hot book or member keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the Python call site of a column expression costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    name: str = "carrel", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName(name).config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return builder.getOrCreate()
