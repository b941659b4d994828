"""SparkSession setup and default configuration for fleetlens jobs."""

import re

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings do not affect results: every job returns the same rows on any session.
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch can need more generated classes than the 100 that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Batches are cached for only seconds, so compression is not worth the overhead.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Avoid writing a small cached batch as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_session(
    master: str | None = None, extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    conf = (
        SparkConf()
        .setAppName("fleetlens")
        .setAll(list((DEFAULT_SPARK_CONF | (extra_conf or {})).items()))
    )
    if master:
        conf.setMaster(master)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    limit_listing_parallelism(spark)
    return spark


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap file listing parallelism, if unset, so Spark does not launch one task per small file."""
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, get_parallelism(spark))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task parallelism, allowing for executors that have not started yet."""
    default_parallelism = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return default_parallelism
    return max(default_parallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
