"""Build the SparkSession for CLI jobs, and clone sessions with config overrides."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs repeatedly generate code for the same few hundred plans.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "starsift", overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default config; ``spark-submit`` handles resource sizing."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | (overrides or {}))
        .getOrCreate()
    )


def clone_session(spark: SparkSession, overrides: dict) -> SparkSession:
    """Create a session with the config of ``spark`` plus overrides, leaving ``spark`` unchanged."""
    session = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in (inherited_conf | overrides).items():
        session.conf.set(key, value)
    return session
