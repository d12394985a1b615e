"""Spark session setup, with the settings that the jobs are tuned for.

The jobs accept any session. This one is used by the CLI.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Numeric overflow should fail the job instead of wrapping around.
    "spark.sql.ansi.enabled": "true",
    # Joins on account or subscription id rely on adaptive query execution to handle skewed keys.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketches are built for a few hundred months at once. By default, Spark falls back to
    # sort-based aggregation beyond 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    "spark.sql.session.timeZone": "UTC",
    # Recording each column expression's Python call site takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the Spark session. Master and resources are left to ``spark-submit``."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("runrate").config(map=settings).getOrCreate()
