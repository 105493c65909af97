"""Build a SparkSession with the configuration the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tallyworks",
    master: str | None = None,
    extra_config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SPARK_CONFIG, **(extra_config or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
