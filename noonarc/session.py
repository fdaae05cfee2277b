"""Build a SparkSession with defaults tuned for the noonarc jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only if the deployment has not already set a value.
PREFERRED_SQL_SETTINGS = {
    # A sample takes one to three bytes of Parquet, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "32m",
    # The streams accept arbitrarily late data and never evict state, so keep it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with tuned defaults. The jobs also run on any other session.

    Args:
        master: Spark master URL. Omit it when using ``spark-submit``.
        options: Spark configuration that overrides the defaults.
    """
    builder = (
        SparkSession.builder.appName("noonarc")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config(map=dict(options or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in PREFERRED_SQL_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
