"""Pregel-style message passing over a graph partitioned into blocks of bounded size.

Node v belongs to block v mod the number of blocks. In each *superstep*, a block reads its incoming
messages and emits new ones, which a shuffle delivers. A message is one row that packs many records,
so Spark's overhead is per pair of blocks rather than per edge and search. A task processes several
blocks in turn, and several supersteps run in one job, whose messages are then written to scratch
storage.

An edge is stored in the block of its lower-degree endpoint. A hub therefore sends one record to
each block, which fans it out, and receives one merged record per block, regardless of its degree.
"""

import math
import pickle
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.loops import (
    create_fixed_plan_session,
    broadcast_function,
    get_task_count,
)
from ledgerloom.operators.joins import join_dimension, union_by_name
from ledgerloom.session import setting
from ledgerloom.sources import files
from ledgerloom.sources.scratch import MaterializedResult, materialize_with_metrics

STEPS_PER_JOB = 10

# Maximum number of rows per result batch returned to Spark.
RECORDS_PER_BATCH = 100_000

# Approximate size in bytes of each batch of output messages passed to Python.
BYTES_PER_BATCH = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Measured in nodes plus edges. A graph is spread over all cores unless that would make its blocks
# smaller than this.
MIN_BLOCK_SIZE = 2_048

# A message is read in the superstep given by ``step``; output of superstep s has step -1 - s.
# Supersteps continue as long as an ``active`` message is pending.
_MESSAGE_ARROW_SCHEMA = pa.schema(
    {
        "block": "int32",
        "step": "int32",
        "kind": "string",
        "active": "bool",
        "records": "binary",
    }
)
_MESSAGE_SPARK_SCHEMA = from_arrow_schema(_MESSAGE_ARROW_SCHEMA)
_CODEC = "zstd"

# One endpoint of an edge, or of all edges between a hub and a ``block``. ``via`` is the join key
# shared by both endpoints.
_ENDPOINT_DTYPE = np.dtype(
    [
        ("node", "i8"),
        ("via", "i8"),
        ("block", "i4"),
        ("channel", "i4"),
        ("length", "i8"),
        ("log_weight", "f8"),
    ]
)

# Pre-aggregates a possibly empty array of records into partial sums.
Aggregator = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Cargo:
    """A message type: a ``record`` dtype with a ``node`` field, and its combiner.

    ``merged`` combines records and returns them sorted by node. ``crossing``, if given, updates
    records in place using the length and log_weight of the edges they traverse.
    """

    record: np.dtype
    merged: Callable[[np.ndarray], np.ndarray]
    crossing: Callable[[np.ndarray, np.ndarray, np.ndarray], None] | None = None

    @classmethod
    def of_amounts(
        cls, dtype: str, reducer: np.ufunc, edge_fn: Callable | None = None
    ) -> "Cargo":
        """Create a message type with one ``amount`` of the given NumPy dtype per node."""

        def combine(records: np.ndarray) -> np.ndarray:
            records, starts = group_by_key(records, records["node"])
            combined = records.take(starts)
            combined["amount"] = reducer.reduceat(records["amount"], starts)
            return combined

        return cls(np.dtype([("node", "i8"), ("amount", dtype)]), combine, edge_fn)


def merge_rows_by_node(reducer: np.ufunc, rows: np.ndarray) -> np.ndarray:
    """Reduce amounts to one row per node, batching nodes that have the same row count."""
    order, starts = group_by_key(np.arange(len(rows)), rows["node"])
    sizes = np.diff(starts, append=len(rows))
    merged = rows.take(order[starts])
    for size in np.unique(sizes[sizes > 1]):
        group_indices = np.flatnonzero(sizes == size)
        row_indices = order[starts[group_indices] + np.arange(size)[:, None]]
        merged["amount"][group_indices] = reducer.reduce(rows["amount"][row_indices])
    return merged


def make_records(dtype: np.dtype, **fields: np.ndarray | float) -> np.ndarray:
    """Build a structured array as long as the first given field; omitted fields are zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def group_by_key(
    records: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the records stably sorted by non-negative key, and each group's start offset."""
    order = keys.argsort(kind="stable")
    return records.take(order), np.flatnonzero(np.diff(keys.take(order), prepend=-1))


class Channels(NamedTuple):
    """A block's source or destination endpoints, each mapped to one of ``count`` channels.

    ``place`` is the local index of each endpoint's node. ``of_block`` maps another block to the
    slice of channels shared with it; both blocks list those channels in the same order.
    """

    place: np.ndarray
    channel: np.ndarray
    count: int
    of_block: dict[int, slice]


class Block:
    """A task's view of one block in one superstep: its ``nodes``, edge endpoints and messages.

    ``number`` is the block's zero-based index, and ``count`` is the total number of blocks.
    """

    def __init__(
        self, nodes: range, step: int, endpoints: pa.Table, messages: pa.Table
    ):
        self.nodes = np.arange(nodes.start, nodes.stop, nodes.step)
        self.step = step
        self.number, self.count = nodes.start, nodes.step
        self._ends, self._parcels = endpoints, messages
        self._due = pc.equal(messages["step"], step)
        self.posted = (
            messages.filter(pc.invert(self._due))
            .cast(_MESSAGE_ARROW_SCHEMA)
            .to_batches()
        )

    def place(self, nodes: np.ndarray) -> np.ndarray:
        """Return the local indices of the given nodes in ``self.nodes``."""
        return nodes // self.count

    def read(self, kind: str, dtype: np.dtype) -> np.ndarray:
        """Return all records of the given kind that are due in this superstep."""
        return _decode_records(self._of_kind(kind), dtype)

    def keep(self, kind: str, records: np.ndarray) -> None:
        """Carry records over to the next superstep, if there is one."""
        self.posted += _parcels(kind, records, self.number, self.step + 1, False)

    def hold(self, kind: str, records: np.ndarray, steps: np.ndarray) -> None:
        """Defer each record to its given later superstep."""
        self.posted += _parcels(kind, records, self.number, steps, True)

    def tell(self, kind: str, records: np.ndarray) -> None:
        """Route records to the blocks that own their nodes in the next superstep, if any."""
        self.posted += _parcels(
            kind, records, records["node"] % self.count, self.step + 1, False
        )

    def report(self, kind: str, records: np.ndarray) -> None:
        """Add records to the run's output."""
        self.posted += _parcels(kind, records, self.number, -1 - self.step, False)

    def send(
        self,
        kind: str,
        records: np.ndarray,
        message_type: Cargo,
        backwards: bool,
        active: bool = True,
    ) -> None:
        """Send records along their nodes' outgoing edges, or incoming edges if ``backwards``."""
        if not len(records):
            return
        endpoints = self._table("sending", backwards)
        merged = message_type.merged(
            _propagate_records(records, message_type, endpoints, "node", "channel")
        )
        endpoint_by_channel = np.zeros(len(endpoints), np.int64)
        endpoint_by_channel[endpoints["channel"]] = np.arange(len(endpoints))
        indices = endpoint_by_channel[merged["node"]]
        merged["node"] = endpoints["via"][indices]
        self.posted += _parcels(
            kind, merged, endpoints["block"][indices], self.step + 1, active
        )

    def receive(self, kind: str, message_type: Cargo, backwards: bool) -> np.ndarray:
        """Return the previous superstep's sent records, unmerged and keyed by receiving node."""
        if not len(incoming := self.read(kind, message_type.record)):
            return incoming
        return _propagate_records(
            incoming, message_type, self._table("receiving", backwards), "via", "node"
        )

    def channels(self, backwards: bool) -> Channels:
        """Return the channels of the block's outgoing edges, or incoming edges if ``backwards``."""
        endpoints = self._table("sending", backwards)
        peer_blocks = np.zeros(endpoints["channel"].max(initial=-1) + 1, np.int64)
        peer_blocks[endpoints["channel"]] = endpoints["block"]
        starts = np.flatnonzero(np.diff(peer_blocks, prepend=-1)).tolist()
        slices = dict(
            zip(
                peer_blocks[starts].tolist(),
                map(slice, starts, [*starts[1:], len(peer_blocks)]),
            )
        )
        return Channels(
            self.place(endpoints["node"]),
            endpoints["channel"].astype(int),
            len(peer_blocks),
            slices,
        )

    def mail(self, kind: str, payloads: dict[int, tuple]) -> None:
        """Send each given block a *payload*, a tuple of any arrays, for the next superstep."""
        self.posted += _build_message_batches(kind, payloads, self.step + 1, True)

    def put_aside(self, kind: str, letter: tuple, spill_dir: str | None) -> None:
        """Add a payload to the output for use in a later run.

        Output is carried through the remaining shuffles of its job. Given a ``spill_dir`` shared by
        all tasks, the payload is written to a new file there, and only its path is shuffled.
        """
        if spill_dir:
            Path(spill_dir).mkdir(parents=True, exist_ok=True)
            Path(path := f"{spill_dir}/{uuid.uuid4().hex}").write_bytes(
                _serialize_payload(letter)
            )
        payloads = {self.number: path if spill_dir else letter}
        self.posted += _build_message_batches(kind, payloads, -1 - self.step, False)

    def letters(self, kind: str) -> Iterator[tuple]:
        """Yield all payloads of the given kind due in this superstep, in no particular order."""
        for payload in map(_deserialize_payload, self._of_kind(kind).to_pylist()):
            yield (
                _deserialize_payload(Path(payload).read_bytes())
                if isinstance(payload, str)
                else payload
            )

    def _of_kind(self, kind: str) -> pa.ChunkedArray:
        mask = pc.and_(self._due, pc.equal(self._parcels["kind"], kind))
        return self._parcels["records"].filter(mask)

    def _table(self, purpose: str, backwards: bool) -> np.ndarray:
        mask = pc.equal(self._ends["kind"], _table_name(purpose, backwards))
        return _decode_records(self._ends["records"].filter(mask), _ENDPOINT_DTYPE)


@dataclass(frozen=True)
class SuperstepRun:
    """The materialized messages of a sequence of supersteps.

    ``finished`` is true if no active messages remain. ``aside`` is the scratch directory to which
    blocks may have spilled payloads.
    """

    spark: SparkSession
    jobs: list[MaterializedResult]
    finished: bool
    aside: str | None = None

    @property
    def last_report(self) -> int:
        """The last superstep that produced output."""
        return max(-1 - min(job.metrics["first"] or 0, 0) for job in self.jobs)

    def reopened(self, kind: str | None, step: str) -> DataFrame:
        """Return this run's output as input messages for another run.

        ``step`` is a SQL expression for the delivery superstep. It may reference ``made``, the
        superstep that produced the message. Without a ``kind``, each message keeps its own.
        """
        spark = self.jobs[0].rows.sparkSession
        folders = [job.folder for job in self.jobs]
        outputs = (
            spark.read.schema(_MESSAGE_SPARK_SCHEMA).parquet(*folders).where("step < 0")
        )
        with_source_step = outputs.selectExpr(
            "block", "-1 - step AS made", "kind", "records"
        )
        delivery_exprs = [
            f"INT({step}) AS step",
            f"'{kind}' AS kind" if kind else "kind",
            "true AS active",
        ]
        return with_source_step.selectExpr("block", *delivery_exprs, "records")

    def reported(
        self, dtype: np.dtype, aggregator: Aggregator = np.asarray
    ) -> DataFrame:
        """Return one row per output record, after applying ``aggregator`` to each message."""
        return self._rows(self.jobs, "step < 0", dtype, aggregator)

    def kept(self, kind: str, dtype: np.dtype) -> DataFrame:
        """Return one row per record of the given kind that the last superstep carried over."""
        return self._rows(self.jobs[-1:], f"kind = '{kind}'", dtype)

    def discard(self) -> None:
        """Delete the materialized messages and any spilled payloads."""
        for job in self.jobs:
            job.discard()
        if self.aside:
            files.discard(self.spark, self.aside)

    def _rows(
        self,
        jobs: list[MaterializedResult],
        condition: str,
        dtype: np.dtype,
        aggregator: Aggregator = np.asarray,
    ) -> DataFrame:
        output_dtype = aggregator(np.empty(0, dtype)).dtype
        schema = pa.schema(
            {
                name: pa.from_numpy_dtype(output_dtype[name])
                for name in output_dtype.names
            }
        )

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Decode one message at a time: its size is bounded by its block, but a whole batch can
            # decompress to any size.
            for message in (
                batch.slice(row, 1) for batch in batches for row in range(len(batch))
            ):
                records = aggregator(_decode_records(message["records"], dtype))
                for offset in range(0, len(records), RECORDS_PER_BATCH):
                    chunk = records[offset : offset + RECORDS_PER_BATCH]
                    yield pa.record_batch(
                        {name: chunk[name].copy() for name in output_dtype.names}
                    )

        messages = self.spark.read.schema(_MESSAGE_SPARK_SCHEMA).parquet(
            *(job.folder for job in jobs)
        )
        return messages.where(condition).mapInArrow(unpack, from_arrow_schema(schema))


def use_small_batches(spark: SparkSession) -> AbstractContextManager:
    """Limit Arrow batch size so tasks reading a ``SuperstepRun`` hold few messages at a time."""
    if spark.conf.get(_BATCH_BYTES_CONF) == str(BYTES_PER_BATCH):
        return nullcontext()
    return setting(spark, _BATCH_BYTES_CONF, BYTES_PER_BATCH)


def block_count(spark: SparkSession, size: int, max_block_size: int) -> int:
    """Return the number of blocks for a graph with ``size`` nodes plus edges."""
    usable_cores = min(spark.sparkContext.defaultParallelism, size // MIN_BLOCK_SIZE)
    return max(2, usable_cores, math.ceil(size / max_block_size))


class BlockGraph:
    """A graph with nodes numbered from 0, whose edges are partitioned and cached by block.

    Edges have ``src`` and ``dst``, and optionally ``length`` and ``log_weight``; pairs must be
    unique. Supplying ``fans_out`` (whether the source has the higher degree) saves two joins. The
    cache is backed by a materialized table, so partitions lost with an executor are simply reread.
    """

    def __init__(self, edges: DataFrame, node_count: int, count: int):
        self._spark = edges.sparkSession
        self.node_count = node_count
        self.count = count
        self._looping = create_fixed_plan_session(self._spark)
        self._tasks = get_task_count(self._spark, count)
        endpoints = _partition_endpoints(edges, count).groupBy("home")
        self._stored = materialize_with_metrics(
            endpoints.applyInArrow(
                _build_endpoint_tables, "home INT, kind STRING, records BINARY"
            )
        )
        partitioned = self._stored.read_in(self._looping).repartitionById(
            self._tasks, "home"
        )
        self._ends = partitioned.sortWithinPartitions("home").persist()
        self._by_home = self._ends.groupBy("home")

    def close(self) -> None:
        """Unpersist the cached edges and delete their materialized table."""
        self._ends.unpersist()
        self._stored.discard()

    def parcels(
        self,
        kind: str,
        rows: MaterializedResult,
        dtype: np.dtype,
        condition: str = "true",
    ):
        """Pack rows with a subset of ``dtype``'s fields into messages for the first superstep."""
        block_count = self.count

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                fields = {name: batch[name].to_numpy() for name in batch.schema.names}
                records = make_records(dtype, **fields)
                yield from _parcels(
                    kind, records, records["node"] % block_count, 0, True
                )

        filtered = rows.read_in(self._looping).where(condition)
        return filtered.select(*set(dtype.names) & set(filtered.columns)).mapInArrow(
            pack, _MESSAGE_SPARK_SCHEMA
        )

    def run(
        self,
        program: Callable[[Block], None],
        *inputs: DataFrame,
        steps: int = 0,
        max_steps: float = math.inf,
        spill_dir: str | None = None,
    ) -> SuperstepRun:
        """Run ``program`` on every block for ``steps`` supersteps, or until nothing is active."""
        jobs, step, last_active = [], 0, max(steps - 1, 0)
        superstep_fn = broadcast_function(
            self._spark, partial(_run_superstep, program, self.node_count, self.count)
        )
        inputs = inputs or [
            self._looping.createDataFrame(_MESSAGE_ARROW_SCHEMA.empty_table())
        ]
        while step <= last_active and step < (steps or max_steps):
            end = min(step + STEPS_PER_JOB, steps or max_steps)
            pending_jobs = [job for job in jobs if (job.metrics["last"] or 0) >= step]
            messages = union_by_name([*inputs, *(job.rows for job in pending_jobs)])
            messages = messages.where(f"step BETWEEN {step} AND {end - 1}")
            for superstep in range(step, end):
                messages = self._step(superstep_fn, superstep, messages)
            max_active_step = F.expr("max(IF(active, step, 0))")
            jobs.append(
                materialize_with_metrics(
                    messages,
                    first=F.min("step"),
                    last=F.max("step"),
                    active=max_active_step,
                )
            )
            for job in pending_jobs:
                if job.metrics["first"] >= 0 and job.metrics["last"] < end:
                    jobs = [other for other in jobs if other is not job]
                    job.discard()
            step, last_active = end, max(last_active, jobs[-1].metrics["active"] or 0)
        return SuperstepRun(self._spark, jobs, step > last_active, spill_dir)

    def _step(
        self, superstep_fn: Callable, number: int, messages: DataFrame
    ) -> DataFrame:
        def process_block(key, endpoints, inbox):
            return superstep_fn(key[0].as_py(), number, endpoints, inbox)

        messages_by_block = messages.repartitionById(self._tasks, "block").groupBy(
            "block"
        )
        return self._by_home.cogroup(messages_by_block).applyInArrow(
            process_block, _MESSAGE_SPARK_SCHEMA
        )


def _run_superstep(
    program: Callable[[Block], None],
    node_count: int,
    count: int,
    number: int,
    *contents,
) -> pa.Table:
    block = Block(range(number, node_count, count), *contents)
    program(block)
    return pa.Table.from_batches(block.posted, _MESSAGE_ARROW_SCHEMA)


def _partition_endpoints(edges: DataFrame, count: int) -> DataFrame:
    """Assign each edge endpoint to its ``home`` block, deduplicating on the higher-degree side."""
    defaults = {"length": F.lit(1), "log_weight": F.lit(0.0)}
    edges = edges.withColumns(
        {k: v for k, v in defaults.items() if k not in edges.columns}
    )
    endpoints = (
        edges if "fans_out" in edges.columns else _with_fan_out_flag(edges)
    ).selectExpr(
        "IF(fans_out, ~src, dst) AS via",
        "stack(2, false, src, dst, fans_out, true, dst, src, NOT fans_out)"
        " AS (is_head, node, other, busier)",
        "length",
        "log_weight",
    )
    return endpoints.selectExpr(
        f"INT(node % {count}) AS home",
        f"INT(other % {count}) AS block",
        "is_head",
        "node",
        "via",
        "IF(busier, 0, length) AS length",
        "IF(busier, 0D, log_weight) AS log_weight",
    ).distinct()


def _with_fan_out_flag(edges: DataFrame) -> DataFrame:
    with_degrees = edges
    for endpoint in ("src", "dst"):
        with_degrees = join_dimension(
            with_degrees,
            edges.groupBy(endpoint).agg(F.count("*").alias(f"at_{endpoint}")),
            endpoint,
        )
    return with_degrees.withColumn("fans_out", F.expr("at_src > at_dst"))


def _table_name(purpose: str, backwards: bool) -> str:
    return f"{purpose} backwards" if backwards else purpose


def _build_endpoint_tables(rows: pa.Table) -> pa.Table:
    """Build a block's endpoint tables for sending and receiving, each sorted by its lookup key."""
    tables = {}
    for is_head in (False, True):
        endpoints = _sort_by_channel(rows, is_head)
        endpoints = group_by_key(endpoints, endpoints["node"])[0]
        tables[_table_name("sending", is_head)] = _encode_records(endpoints)
        endpoints = endpoints.take(endpoints["via"].argsort(kind="stable"))
        endpoints = np.delete(
            endpoints,
            np.flatnonzero(
                (np.diff(endpoints["via"]) | np.diff(endpoints["node"])) == 0
            ),
        )
        tables[_table_name("receiving", not is_head)] = _encode_records(endpoints)
    home_column = pa.repeat(rows["home"][0], len(tables))
    return pa.table(
        {"home": home_column, "kind": list(tables), "records": list(tables.values())}
    )


def _sort_by_channel(rows: pa.Table, is_head: bool) -> np.ndarray:
    """Return a block's destination or source endpoints by channel, copied one column at a time."""
    mask = rows["is_head"].to_numpy() == is_head
    endpoints = np.zeros(mask.sum(), _ENDPOINT_DTYPE)
    for name in set(_ENDPOINT_DTYPE.names) & set(rows.schema.names):
        endpoints[name] = rows[name].to_numpy()[mask]
    endpoints = endpoints.take(
        np.lexsort((endpoints["node"], endpoints["via"], endpoints["block"]))
    )
    endpoints["channel"][1:] = np.cumsum(
        (np.diff(endpoints["block"]) | np.diff(endpoints["via"])) != 0
    )
    return endpoints


def _propagate_records(
    records: np.ndarray,
    message_type: Cargo,
    endpoints: np.ndarray,
    join_key: str,
    target_field: str,
) -> np.ndarray:
    """Join records to endpoints on node = ``join_key``, taking ``target_field`` as the new node."""
    run_starts = np.flatnonzero(
        np.diff(records["node"], prepend=records["node"][:1] - 1)
    )
    keys = endpoints[join_key].copy()
    nodes = records["node"][run_starts]
    run_lengths = np.diff(run_starts, append=len(records))
    first_match = np.searchsorted(keys, nodes)
    match_counts = (np.searchsorted(keys, nodes, side="right") - first_match).repeat(
        run_lengths
    )
    indices = (
        first_match.repeat(run_lengths) - match_counts.cumsum() + match_counts
    ).repeat(match_counts) + np.arange(match_counts.sum())
    propagated = records.repeat(match_counts)
    propagated["node"] = endpoints[target_field][indices]
    if message_type.crossing:
        message_type.crossing(
            propagated, endpoints["length"][indices], endpoints["log_weight"][indices]
        )
    return propagated


def _parcels(
    kind: str,
    records: np.ndarray,
    block: np.ndarray | int,
    step: np.ndarray | int,
    active: bool,
) -> list[pa.RecordBatch]:
    """Pack records into one message per block and step; at most one of the two may vary."""
    if not len(records):
        return []
    block, step = np.broadcast_arrays(np.atleast_1d(block), np.atleast_1d(step))
    order, starts = group_by_key(np.arange(len(block)), block + np.abs(step))
    if (np.diff(order) < 0).any():
        records = records.take(order)
    columns = [
        *(
            pa.array(routing_key[order[starts]], pa.int32())
            for routing_key in (block, step)
        ),
        *(pa.repeat(constant, len(starts)) for constant in (kind, active)),
        pa.array(map(_encode_records, np.split(records, starts[1:])), pa.binary()),
    ]
    return [pa.record_batch(columns, schema=_MESSAGE_ARROW_SCHEMA)]


def _build_message_batches(
    kind: str, payloads: dict, step: int, active: bool
) -> list[pa.RecordBatch]:
    """Serialize each block's payload into one message."""
    if not payloads:
        return []
    constant_columns = ([value] * len(payloads) for value in (step, kind, active))
    columns = [
        list(payloads),
        *constant_columns,
        list(map(_serialize_payload, payloads.values())),
    ]
    return [pa.record_batch(columns, schema=_MESSAGE_ARROW_SCHEMA)]


def _serialize_payload(letter: tuple | str) -> bytes:
    content = pickle.dumps(letter, pickle.HIGHEST_PROTOCOL)
    return len(content).to_bytes(8) + pa.compress(content, _CODEC, asbytes=True)


def _deserialize_payload(sealed: bytes) -> tuple | str:
    return pickle.loads(
        pa.decompress(memoryview(sealed)[8:], int.from_bytes(sealed[:8]), _CODEC)
    )


def _encode_records(records: np.ndarray) -> bytes:
    """Compress records in a columnar layout, since Spark copies them many times in transit."""
    fields = []
    for name in records.dtype.names:
        values = records[name]
        if _is_sparse(values):
            nonzero_mask = values != 0
            fields += [
                np.packbits(nonzero_mask),
                values.ravel().take(np.flatnonzero(nonzero_mask)),
            ]
        else:
            fields.append(values.copy())
    content = b"".join(field.data for field in fields)
    header = len(records).to_bytes(8) + len(content).to_bytes(8)
    return header + pa.compress(content, _CODEC, asbytes=True)


def _is_sparse(values: np.ndarray) -> bool:
    """Return whether to encode a field as a bitmap plus its nonzero values.

    This applies to rows of amounts, which are mostly zeros.
    """
    return values.ndim == 2 and values.itemsize > 1


def _decode_records(
    messages: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    messages = messages.to_pylist()
    offsets = np.cumsum([0, *(int.from_bytes(message[:8]) for message in messages)])
    records = np.empty(offsets[-1], dtype)
    for message, chunk in zip(messages, np.split(records, offsets[1:])):
        content = pa.decompress(
            memoryview(message)[16:], int.from_bytes(message[8:16]), _CODEC
        )
        stream = pa.BufferReader(content)
        for name in dtype.names:
            chunk[name] = _read_next_field(stream, chunk[name]).reshape(
                chunk[name].shape
            )
    return records


def _read_next_field(stream: pa.BufferReader, template: np.ndarray) -> np.ndarray:
    def read(count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(stream.read_buffer(count * dtype.itemsize), dtype)

    if not _is_sparse(template):
        return read(template.size, template.dtype)
    nonzero_indices = np.flatnonzero(
        np.unpackbits(read(-(-template.size // 8), np.dtype("u1"))).view(bool)
    )
    values = np.zeros(template.size, template.dtype)
    values[nonzero_indices] = read(len(nonzero_indices), template.dtype)
    return values
