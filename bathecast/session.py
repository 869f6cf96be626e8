"""Spark session settings. These only affect performance: results are the same in any session and time zone."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_OPTIONS = {
    "spark.ui.enabled": "false",
    # Clean up unreferenced checkpoints, which would otherwise accumulate in a streaming job.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run has several hundred stages, which a streaming job would otherwise recompile for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, Spark retains plans and metrics for 1,000 completed queries, even with the UI disabled.
    "spark.sql.ui.retainedExecutions": "20",
    "spark.ui.retainedJobs": "100",
    "spark.ui.retainedStages": "100",
    # These pools start a new thread per stage until they reach their limit, even if existing threads are idle.
    "spark.sql.shuffleExchange.maxThreadThreshold": "64",
    "spark.sql.resultQueryStage.maxThreadThreshold": "64",
}

_DEFAULTS = {
    # Wide stages can generate methods too large to JIT-compile; these run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Readings compress to a few bytes per row, so even small files and shuffles are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A default 128 MB partition would hold 20 million readings, too many for a task to sort without spilling.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # With a single writer, a task must sort all its rows just to write a few category and period partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}

# Parallel partition discovery launches a separate job, which only pays off on a cluster.
_LOCAL_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "100000"}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("bathecast").config(
        map={**_STARTUP_OPTIONS, **(options or {})}
    )
    return apply_defaults((builder.master(master) if master else builder).getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply Spark SQL tuning defaults without overriding user settings."""
    # The default of 200 shuffle partitions is too many for one machine and too few for a large cluster.
    cores = spark.sparkContext.defaultParallelism
    num_partitions = cores if is_local(spark) else max(200, 4 * cores)
    shuffle_options = {"spark.sql.shuffle.partitions": str(num_partitions)}
    _set_if_unset(spark, shuffle_options | (_LOCAL_DEFAULTS if is_local(spark) else {}))
    return configure_task_sizes(spark)


def configure_task_sizes(spark: SparkSession) -> SparkSession:
    """Tune task sizes for wide, highly compressed rows in many small files, without overriding user settings."""
    # By default, Spark would launch one listing task per site folder, up to 10,000 tasks.
    listing_parallelism = str(4 * spark.sparkContext.defaultParallelism)
    _set_if_unset(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism
        },
    )
    _set_if_unset(spark, _DEFAULTS)
    return spark


def _set_if_unset(spark: SparkSession, options: Mapping[str, str]) -> None:
    for key, value in options.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
