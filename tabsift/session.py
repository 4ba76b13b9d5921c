"""Build a Spark session with the settings that the jobs are tuned for."""

from pyspark.sql import SparkSession

# These apply unless the cluster, spark-submit or the caller has set them.
RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are grouped by column name; avoid the sort-based aggregation fallback on wide tables.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Limit generated methods to the maximum size that the JVM will JIT-compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_STARTUP_SETTINGS = {
    # Recording the Python call site of every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "tabsift",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The library also works with externally created sessions."""
    builder = SparkSession.builder.appName(app_name).config(
        map=_STARTUP_SETTINGS | (settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for name, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
