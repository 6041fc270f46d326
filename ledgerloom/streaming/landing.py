"""Helpers for reading a landing directory as a stream and running streaming jobs on it.

Each job in this package takes a streaming DataFrame and a warehouse and returns a writer; the caller
sets the trigger and checkpoint. No job uses a watermark, because late rows must never be dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgerloom.sources import files
from ledgerloom.sources.scratch import new_scratch_path
from ledgerloom.sources.warehouse import Warehouse

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 << 30

REPLAY_BATCHES = 3

StreamJob = Callable[[DataFrame, Warehouse], DataStreamWriter]


def read_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` and its subdirectories."""
    options = {"recursiveFileLookup": True, "maxBytesPerTrigger": bytes_per_batch}
    # By default Spark skips files more than a week older than the newest one it has seen.
    options["maxFileAge"] = "36500d"
    return spark.readStream.schema(schema).options(**options).parquet(landing_dir)


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume from ``checkpoint_dir``, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def replay(
    df: DataFrame, job: StreamJob, ledger: Warehouse, num_batches: int = REPLAY_BATCHES
) -> None:
    """Backfill a streaming job's tables by replaying all rows of a stored table.

    Rows are randomly split into batches. The job stops after each batch and is recreated from its
    checkpoint for the next, as it would be under a scheduler.
    """
    spark = df.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    staging_dir = f"{replay_dir}/outbox"
    landing_dir = f"{replay_dir}/landing"
    batched_df = df.withColumn("delivery", F.floor(F.rand(seed=0) * num_batches))
    batched_df.write.partitionBy("delivery").parquet(staging_dir)
    if not files.list_names(spark, staging_dir):
        df.write.parquet(f"{staging_dir}/empty")

    for batch_index, name in enumerate(files.list_names(spark, staging_dir)):
        files.move(spark, f"{staging_dir}/{name}", f"{landing_dir}/{batch_index}")
        run_available_now(
            job(read_landing_stream(spark, landing_dir, df.schema), ledger),
            f"{replay_dir}/checkpoint",
        )
