"""Utilities that reduce per-job overhead in loops running hundreds of small Spark jobs."""

import gc
import math
import pickle
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Loops over blocks of known size do not benefit from adaptive replanning after each shuffle.
FIXED_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
}

# Maximum number of blocks or shards that one task in a loop processes sequentially.
WORK_UNITS_PER_TASK = 8

# A worker's imports create more objects than this, while a short task creates far fewer.
_GC_FREEZE_THRESHOLD = 20_000

# Once malloc has freed an allocation this large, it retains smaller ones for reuse.
_MALLOC_WARMUP_BYTES = 30 << 20


@lru_cache(maxsize=4)
def _new_session(spark: SparkSession) -> SparkSession:
    return spark.newSession()


def create_fixed_plan_session(spark: SparkSession) -> SparkSession:
    """Return a session for long loops, with ``FIXED_PLAN_SETTINGS`` overriding ``spark``'s config."""
    session = _new_session(spark)
    current_conf = session.conf.getAll
    inherited_conf = {
        k: v for k, v in spark.conf.getAll.items() if k not in FIXED_PLAN_SETTINGS
    }
    for name, value in (FIXED_PLAN_SETTINGS | inherited_conf).items():
        if current_conf.get(name) != value:
            session.conf.set(name, value)
    return session


def get_task_count(spark: SparkSession, num_work_units: int) -> int:
    """Return the task count that processes the blocks or shards in the fewest waves of all cores."""
    cores = spark.sparkContext.defaultParallelism
    return min(
        num_work_units,
        cores * math.ceil(num_work_units / (cores * WORK_UNITS_PER_TASK)),
    )


class _PickledFunction:
    """A wrapper that unpickles to the original function, including its code."""

    def __init__(self, function: Callable):
        self._code = cloudpickle.dumps(function)

    def __reduce__(self):
        return pickle.loads, (self._code,)


def broadcast_function(spark: SparkSession, function: Callable) -> Callable:
    """Broadcast a function used by many jobs and return a proxy to call with plain values only.

    Library code is serialized with every closure that uses it. As a broadcast it is pickled once
    and loaded once per worker, rather than for every job and task.
    """

    def wrapper(*args):
        _prepare_worker()
        return function(*args)

    broadcast = spark.sparkContext.broadcast(_PickledFunction(wrapper))
    return lambda *args: broadcast.value(*args)


def _prepare_worker() -> None:
    """Freeze the GC and warm up malloc, so short tasks skip scanning imports and reuse memory."""
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.freeze()
        np.empty(_MALLOC_WARMUP_BYTES, np.uint8)
