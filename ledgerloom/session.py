"""SparkSession setup and configuration tuned for the project's jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Skew detection uses compressed sizes, and rows sharing a key compress better than others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Without this, Spark averages shuffle block sizes above 2,000 partitions, hiding hot keys.
    "spark.shuffle.accurateBlockSkewedFactor": "2",
    # Prefer a shuffled hash join when one side's partitions are small, to avoid sorting long keys.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Keep streaming state on disk because running totals per address outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Iterative jobs reuse more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column dominates planning time in iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

LOCAL_SPARK_CONF = {
    # Every sort and hash table first zeroes a full memory page, which is up to 64 MB by default.
    "spark.buffer.pageSize": "2m",
    # Over TCP, every Python task waits about 40 ms for a delayed ACK.
    "spark.python.unix.domain.socket.enabled": "true",
}


def build_session(
    local_cores: int | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session, locally on ``local_cores`` if set, else on the spark-submit master.

    ``settings`` extends and overrides ``DEFAULT_SPARK_CONF``.
    """
    builder = SparkSession.builder.appName("ledgerloom")
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
        builder = builder.config(map=LOCAL_SPARK_CONF)
    return builder.config(map=DEFAULT_SPARK_CONF | (settings or {})).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int | bool) -> Iterator[None]:
    """Override a Spark config value within a ``with`` block and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
