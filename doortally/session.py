"""SparkSession factory with the recommended configuration. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins use no broadcast hints: AQE broadcasts a side whose runtime size is small enough,
    # and otherwise splits skewed partitions, even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 timestamps have no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Window functions are expensive per byte, so even small daily inputs benefit from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A single job generates more classes than the default cache size of 100, and streams reuse them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Only hexadecimal session ids are lower-cased, so ICU case mappings are unnecessary.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Streaming jobs checkpoint small results in every micro-batch, so clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "doortally",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the one set by spark-submit is used."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
