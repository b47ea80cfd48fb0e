"""Recommended Spark configuration for the jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
ALLOW_DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

RECOMMENDED_SETTINGS = {
    # AQE sizes shuffle partitions, chooses broadcast joins from runtime statistics and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs checkpoint on every iteration, so clean up checkpoints that are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing Python call sites costs about ten JVM calls for every Column in a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or micro-batch overflows the default codegen cache of 100 classes, preventing reuse by the next one.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Streaming state is never evicted, so keep it on disk in RocksDB and checkpoint only the changelog.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Prune the order lines scan with a Bloom filter on the period's orders. The default limit is 10 MB of order IDs.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "2g",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": str(2**24),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumItems": str(2**24),
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(2**27),
    "spark.sql.optimizer.runtime.bloomFilter.maxNumBits": str(2**27),
    # The JVM and the Python worker each hold several off-heap copies of an Arrow batch, which defaults to 64 MB.
    ARROW_BATCH_BYTES: str(2 << 20),
    # JSON allows duplicate keys (the last value is used), but by default Spark rejects them when parsing a VARIANT.
    ALLOW_DUPLICATE_JSON_KEYS: "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "supplymart",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, overridden by ``settings``.

    Leave ``master`` unset under ``spark-submit``, which sets it.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def apply_recommended_setting(spark: SparkSession, key: str) -> None:
    """Set ``key`` to its recommended value on an existing session, unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, RECOMMENDED_SETTINGS[key])


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection.

    Intended for writes, whose shuffle output is never reused. An explicit session setting takes precedence.
    """
    if spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)
