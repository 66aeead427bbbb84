"""SparkSession setup for the CLI. The deployment configures master, memory and partitions."""

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These defaults do not affect results, and values set by the deployment take precedence.
TUNING_CONFIG = {
    # Use a shuffled hash join to avoid sorting orders when the smaller side fits in task memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let a task hold all its client-month sketches without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Keep the plan description cheap, since Spark regenerates it after every stage.
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    app_name: str = "payops", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the library defaults."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**_STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    for key, value in TUNING_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
