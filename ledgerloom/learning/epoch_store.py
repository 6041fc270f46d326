"""Per-epoch attention model checkpoints, used to resume training or score with any epoch."""

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, StructType

from ledgerloom.learning.attention import AttentionModel
from ledgerloom.learning.attention_training import Training
from ledgerloom.learning.optimize import Settings
from ledgerloom.schemas import GAT_WEIGHTS, DOUBLE, INT, build_schema
from ledgerloom.sources import files
from ledgerloom.sources.literals import to_arrow_table

SCHEMA = StructType(
    [
        *build_schema(epoch=INT),
        *GAT_WEIGHTS,
        *build_schema(skipped=BooleanType(), mean_nll=DOUBLE, accuracy=DOUBLE),
    ]
)

_STATE_METADATA_KEY = b"training_state"


@dataclass(frozen=True)
class EpochStore:
    """A Parquet table with one small checkpoint file per epoch, holding weights and metrics.

    Each file is written atomically and stores the optimiser state in its metadata, so a resumed
    run continues exactly as the interrupted one would have. ``run`` identifies the training run;
    resuming from a store created with a different ``run`` raises an error.
    """

    spark: SparkSession
    path: str
    run: str = ""

    def read(self) -> DataFrame:
        """Read all stored epochs using ``SCHEMA``."""
        return self.spark.read.schema(SCHEMA).parquet(self.path)

    def units(self, epoch: int) -> DataFrame:
        """Read one epoch's weights in the saved-model schema."""
        return self.spark.read.schema(GAT_WEIGHTS).parquet(
            f"{self.path}/{_name(epoch)}"
        )

    def latest(self, settings: Settings) -> Training | None:
        """Restore the training state from the latest checkpoint, or return None if none exists."""
        if not (file_names := files.list_names(self.spark, self.path)):
            return None
        content = files.read_bytes(self.spark, f"{self.path}/{file_names[-1]}")
        state = json.loads(
            pq.read_schema(pa.BufferReader(content)).metadata[_STATE_METADATA_KEY]
        )
        if state["run"] != self.run:
            raise ValueError(f"{self.path} holds another training: {state['run']}")
        training = Training.of(
            AttentionModel.from_table(self.units(state["epoch"])), settings
        )
        training.epoch, training.optimiser.steps = state["epoch"], state["updates"]
        training.optimiser.mean, training.optimiser.square = np.array(state["moments"])
        return training

    def add(self, training: Training) -> None:
        """Checkpoint a model that has just been evaluated, unless its epoch is already stored."""
        epoch = training.epoch
        optimiser = training.optimiser
        if files.exists(self.spark, f"{self.path}/{_name(epoch)}"):
            return
        node_counts = training.tally("actual")
        metrics = (
            not math.isfinite(training.losses.get(epoch, 0.0)),
            _mean_per_node(training.tally("nll"), node_counts[1:]),
            _mean_per_node(training.tally("hits"), node_counts),
        )
        table = to_arrow_table(
            [(epoch, *unit, *metrics) for unit in training.model.units()], SCHEMA
        )
        moments = np.array([optimiser.mean, optimiser.square]).tolist()
        state = {
            "run": self.run,
            "epoch": epoch,
            "updates": optimiser.steps,
            "moments": moments,
        }
        # The model is already on the driver; a Spark job for so few rows would double epoch time.
        sink = pa.BufferOutputStream()
        pq.write_table(
            table.replace_schema_metadata({_STATE_METADATA_KEY: json.dumps(state)}),
            sink,
        )
        files.write_bytes_atomic(
            self.spark, self.path, _name(epoch), sink.getvalue().to_pybytes()
        )


def _name(epoch: int) -> str:
    return f"epoch-{epoch:09d}.parquet"


def _mean_per_node(totals: np.ndarray, node_counts: np.ndarray) -> float | None:
    return float(totals.sum() / node_counts.sum()) if node_counts.any() else None
