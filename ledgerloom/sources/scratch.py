"""Materialization of intermediate results in the cluster's shared checkpoint directory.

A materialized table truncates lineage, survives executor loss and, unlike ``checkpoint()``, gives
the planner accurate size statistics for downstream joins.
"""

import re
import tempfile
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import wraps
from threading import get_ident
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import setting
from ledgerloom.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_run_folders: dict[str, str] = {}

# Scratch paths written by each running job, keyed by thread id.
_scratch_paths_by_job: dict[int, list[str]] = {}


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _run_folders:
        _run_folders[scratch_root] = files.new_folder(scratch_root, "ledgerloom")
    return files.new_folder(_run_folders[scratch_root], prefix)


def get_mounted_path(spark: SparkSession, folder: str) -> str | None:
    """Return the local path of ``folder`` for Python tasks, or None if only Spark can access it."""
    uri = spark._jvm.org.apache.hadoop.fs.Path(folder).toUri()
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    scheme = uri.getScheme() or urlparse(default_fs).scheme
    return uri.getPath() if scheme == "file" else None


def clear_scratch(spark: SparkSession) -> None:
    """Delete this process's scratch directories. Call only when their DataFrames are no longer needed."""
    while _run_folders:
        files.discard(spark, _run_folders.popitem()[1])


@dataclass(frozen=True)
class MaterializedResult:
    """A DataFrame stored in scratch space, with the metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict
    folder: str

    def read_in(self, spark: SparkSession) -> DataFrame:
        """Read the materialized rows in another Spark session."""
        return spark.read.schema(self.rows.schema).parquet(self.folder)

    def discard(self) -> None:
        """Delete the scratch files; ``rows`` cannot be read afterwards."""
        files.discard(self.rows.sparkSession, self.folder)


def write_measured(
    rows: DataFrame,
    folder: str,
    rows_per_file: int = 0,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
    **metrics: Column,
) -> dict:
    """Write a new Parquet directory and return ``row_count`` and ``metrics`` from the same pass."""
    observation = Observation()
    aggregates = [aggregate.alias(name) for name, aggregate in metrics.items()]
    observed_df = rows.observe(
        observation, F.count("*").alias("row_count"), *aggregates
    )
    # Shuffle files are not needed after the write, and would otherwise stay on the
    # executors' disks until the next garbage collection.
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP, True):
        writer = observed_df.write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(
            folder, partitionBy=list(partition_by) or None, compression=codec
        )
    return observation.get


def materialize_with_metrics(rows: DataFrame, **metrics: Column) -> MaterializedResult:
    """Materialize ``rows`` in scratch space, computing the given metrics during the write."""
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "step")
    observed_metrics = write_measured(rows, scratch_path, **metrics)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_path)
    _scratch_paths_by_job.get(get_ident(), []).append(scratch_path)
    return MaterializedResult(
        materialized_df,
        observed_metrics.pop("row_count"),
        observed_metrics,
        scratch_path,
    )


def read_materialized(results: list[MaterializedResult]) -> DataFrame:
    """Read several materialized results with the same schema in a single scan."""
    first_df = results[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(result.folder for result in results)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` so that multiple queries can reuse it without recomputation."""
    return materialize_with_metrics(rows).rows


def releases_its_steps(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its output and then delete its intermediate results."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        if get_ident() in _scratch_paths_by_job:
            return job(*args, **kwargs)
        _scratch_paths_by_job[get_ident()] = []
        try:
            result = materialize_with_metrics(job(*args, **kwargs))
        finally:
            scratch_paths = _scratch_paths_by_job.pop(get_ident())
        for path in scratch_paths:
            if path != result.folder and files.exists(result.rows.sparkSession, path):
                files.discard(result.rows.sparkSession, path)
        return result.rows

    return wrapper
