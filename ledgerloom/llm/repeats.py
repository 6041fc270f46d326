"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer: the smallest
hash among the shorter substrings it contains. Identical windows have the same anchor and adjacent
windows usually do, so each text splits into *segments* with one anchor each. Partitioning segments
by anchor co-locates all identical windows in one shard. Each shard's suffix array, built by
external-memory induced sorting, then identifies every occurrence after the first.

Two optimisations keep shards small and balanced without changing the result. Segments whose anchor
occurs only once are pruned. Identical segments are deduplicated to their first occurrence, so a
passage copied a million times is sorted once. If an anchor is still skewed (``crowded``), its
segments are split again with longer anchors to spread them across shards. The longest anchor is the
whole window, which cannot be skewed.
"""

import logging
import math
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import lengths_to_offsets, pieces
from ledgerloom.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    let,
    pack_row,
    text_or_empty,
    unpack_row,
)
from ledgerloom.llm.induced_sort import build_suffix_array
from ledgerloom.llm.spill import AppendOnlyArray, Workspace
from ledgerloom.operators.joins import join_dimension, union_by_name
from ledgerloom.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
    new_scratch_path,
)

log = logging.getLogger(__name__)

# Maximum windows per segment. Needed because periodic text has the same anchor throughout.
MAX_SEGMENT_LENGTH = 256

# Very long texts are hashed in chunks of this many windows.
WINDOWS_PER_CHUNK = 1 << 18

# An anchor is skewed if its distinct segments exceed this count or a quarter of a shard.
MAX_SEGMENTS = 2 * MAX_SEGMENT_LENGTH

# Beyond TASKS_PER_CORE, each task sorts several shards sequentially, up to MAX_SHARDS_PER_TASK.
TASKS_PER_CORE = 8
MAX_SHARDS_PER_TASK = 64

# A passage is the input to segmentation: either a whole document or a skewed segment.
_PASSAGE_KEY_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "origin"]

# A run is a sequence of consecutive windows in one document.
_RUN_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "start", "windows"]
_RUN_SCHEMA = "id long, version long, start long, windows long"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 4 << 20,
    spill_dir: str | None = None,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that also occurs earlier.

    Occurrences are ordered by document ID, then by offset; matches never span documents. Adds the
    columns ``removed`` (the maximal removed byte ranges) and ``kept`` (the remaining UTF-8 bytes,
    which may be split mid-character), overwriting any existing columns with those names.

    Each shard's large arrays and queues spill to ``spill_dir``, which defaults to the shared
    scratch directory if it is locally mounted. If neither is available, shards are sorted in
    memory; budget 60 times ``shard_bytes``.

    Null and empty texts produce an empty ``kept``, and long texts are never truncated. Duplicate
    rows count as one document and do not match each other. Null IDs sort last, and texts with the
    same ID are ordered by text hash. Empty input produces empty output.
    """
    if length < 2:
        raise ValueError("repeated strings must be at least two bytes long")
    text_bytes = text_or_empty().cast("binary").alias("bytes")
    workspace = Workspace(spill_dir or _get_local_scratch_dir(docs))
    if workspace.folder is None:
        log.warning(
            "no spill_dir, and scratch space is not mounted: shards are sorted in memory"
        )
    ranges_df = _find_duplicate_ranges(
        docs.select(*document_key(), text_bytes), length, shard_bytes, workspace
    )
    joined_df = join_dimension(
        docs.select(pack_row(), *document_key()),
        ranges_df,
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    joined_df = joined_df.select(
        "row", "row.text", F.coalesce("removed", F.array()).alias("removed")
    )
    return unpack_row(
        joined_df.withColumn("kept", let(text_bytes, _strip_removed_ranges)),
        "removed",
        "kept",
    )


def _get_local_scratch_dir(docs: DataFrame) -> str | None:
    scratch_uri = urlparse(new_scratch_path(docs.sparkSession, "spill"))
    default_fs = docs.sparkSession.sparkContext._jsc.hadoopConfiguration().get(
        "fs.defaultFS"
    )
    return (
        scratch_uri.path
        if (scratch_uri.scheme or urlparse(default_fs).scheme) == "file"
        else None
    )


def _find_duplicate_ranges(
    texts: DataFrame, length: int, shard_bytes: int, workspace: Workspace
) -> DataFrame:
    passages = texts.withColumn("origin", F.lit(0).cast("long"))
    flagged_results = []
    collision_results = []
    for anchor_bytes in _anchor_lengths(length):
        skew_threshold = (
            min(MAX_SEGMENTS, shard_bytes // 4 // length)
            if anchor_bytes < length
            else math.inf
        )
        flagged_results.append(_find_shared_segments(passages, length, anchor_bytes))
        collision_results.append(
            _find_anchor_collisions(
                flagged_results[-1].rows, passages, length, skew_threshold
            )
        )
        if not collision_results[-1].metrics["crowded"]:
            break
        passages = (
            collision_results[-1]
            .rows.filter("crowded")
            .withColumnRenamed("start", "origin")
        )

    num_shards = (
        sum(result.metrics["size"] or 0 for result in collision_results) // shard_bytes
        + 1
    )
    unskewed_df = union_by_name(
        result.rows.filter("NOT crowded") for result in collision_results
    )
    run_dfs = [_sorted_out(unskewed_df, num_shards, length, workspace)]
    run_dfs += [
        result.rows.filter("copy").select(*_RUN_COLUMNS) for result in flagged_results
    ]
    ranges_df = materialize(_merge_runs_into_ranges(union_by_name(run_dfs), length))
    for intermediate in (*flagged_results, *collision_results):
        intermediate.discard()
    return ranges_df


def _anchor_lengths(length: int) -> list[int]:
    shortest = 1 << (max(length // 3, 1).bit_length() - 1)
    return sorted({shortest, length * 4 // 5, length})


def _find_shared_segments(
    passages: DataFrame, length: int, anchor_bytes: int
) -> MaterializedResult:
    """Return segments with a recurring anchor, flagging duplicates of earlier ones as ``copy``."""
    segments = materialize_with_metrics(
        _extract_segments(passages, length, anchor_bytes)
    )
    shared = materialize_with_metrics(
        join_dimension(
            segments.rows, _find_recurring_anchors(segments.rows), "anchor", "left_semi"
        )
    )
    segments.discard()
    flagged = materialize_with_metrics(
        _flag_duplicates(shared.rows, ["anchor", "content"])
    )
    shared.discard()
    return flagged


def _find_anchor_collisions(
    flagged_df: DataFrame, passages: DataFrame, length: int, skew_threshold: float
) -> MaterializedResult:
    """Return distinct segments that share an anchor, with their bytes.

    ``crowded`` is set when the anchor occurs more than ``skew_threshold`` times.
    """
    distinct_df = flagged_df.filter(~F.col("copy")).select(
        *_RUN_COLUMNS, "origin", "anchor", "periodic"
    )
    collisions_df = join_dimension(
        distinct_df, _find_recurring_anchors(distinct_df), "anchor"
    )
    collisions_df = collisions_df.withColumn("crowded", F.col("times") > skew_threshold)
    unskewed_bytes = F.expr("sum(IF(crowded, 0, length(bytes)))")
    return materialize_with_metrics(
        _with_segment_bytes(collisions_df, passages, length),
        size=unskewed_bytes,
        crowded=F.count_if("crowded"),
    )


def _extract_segments(passages: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Split passages into segments, each with a ``content`` hash instead of its raw bytes."""
    column_names = [
        *_PASSAGE_KEY_COLUMNS,
        "start",
        "windows",
        "anchor",
        "periodic",
        "content",
    ]

    def segment_batches(batches):
        for batch in pieces(batches):
            chunks = [
                (np.full(len(columns[0]), row_idx), *columns)
                for row_idx, text in enumerate(batch["bytes"].to_pylist())
                for columns in _segment_text(text, length, anchor_bytes)
            ]
            if chunks:
                row_indices, *columns = map(np.concatenate, zip(*chunks))
                yield pa.record_batch(
                    [
                        *batch.select(_PASSAGE_KEY_COLUMNS).take(row_indices).columns,
                        *columns,
                    ],
                    column_names,
                )

    schema = ", ".join(
        f"{name} {'boolean' if name == 'periodic' else 'long'}" for name in column_names
    )
    segments = passages.select(*_PASSAGE_KEY_COLUMNS, "bytes").mapInArrow(
        segment_batches, schema
    )
    return segments.withColumn("start", F.col("origin") + F.col("start"))


def _segment_text(
    text: bytes, length: int, anchor_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for offset in range(0, len(text) - length + 1, WINDOWS_PER_CHUNK):
        chunk = text[offset : offset + WINDOWS_PER_CHUNK + length - 1]
        hashes = _sliding_reduce(
            np.frombuffer(chunk, np.uint8).astype(np.uint64),
            anchor_bytes,
            _combine_hashes,
        )
        anchors = _sliding_reduce(hashes, length - anchor_bytes + 1, np.minimum)
        same_anchor = anchors[1:] == anchors[:-1]
        starts = np.flatnonzero(np.concatenate([[True], ~same_anchor, [True]]))
        oversized = np.flatnonzero(starts[1:] - starts[:-1] > MAX_SEGMENT_LENGTH)
        if len(oversized):
            split_points = [
                np.arange(starts[i], starts[i + 1], MAX_SEGMENT_LENGTH)
                for i in oversized
            ]
            starts = np.union1d(starts, np.concatenate(split_points))
        starts, ends = starts[:-1], starts[1:]
        # If the anchor is unchanged after its substring leaves the window, that substring repeats.
        is_periodic = np.append(
            same_anchor & (hashes[: len(same_anchor)] == anchors[:-1]), False
        )
        spans = zip(starts.tolist(), (ends + length - 1).tolist())
        content_hashes = np.array(
            [xxhash.xxh3_64_intdigest(chunk[start:end]) for start, end in spans],
            np.uint64,
        )
        yield (
            starts + offset,
            ends - starts,
            anchors[starts].view(np.int64),
            np.logical_or.reduceat(is_periodic, starts),
            content_hashes.view(np.int64),
        )


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span on each pass."""
    covered = 1
    while step := min(covered, width - covered):
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * np.uint64(0x9E3779B97F4A7C15)
    mixed += right
    mixed ^= mixed >> np.uint64(32)
    return mixed


def _find_recurring_anchors(segments: DataFrame) -> DataFrame:
    occurrences = F.sum(1 + F.col("periodic").cast("int")).alias("times")
    return segments.groupBy("anchor").agg(occurrences).filter(F.col("times") > 1)


def _flag_duplicates(runs: DataFrame, key: list[str]) -> DataFrame:
    """Add a ``copy`` column that is true when an earlier run has the same ``key``."""
    position = F.struct(*DOCUMENT_KEY_COLUMNS, "start")
    first_positions_df = runs.groupBy(*key).agg(F.min(position).alias("first"))
    return (
        join_dimension(runs, first_positions_df, key)
        .withColumn("copy", position != F.col("first"))
        .drop("first")
    )


def _with_segment_bytes(
    segments: DataFrame, passages: DataFrame, length: int
) -> DataFrame:
    """Add each segment's bytes, grouping by passage so that each passage is joined only once."""

    def slice_segments(text: Column) -> Column:
        def with_bytes(segment: Column) -> Column:
            start = segment["start"] - F.col("origin") + 1
            size = segment["windows"] + length - 1
            return segment.withField(
                "bytes", text.substr(start.cast("int"), size.cast("int"))
            )

        return F.transform("wanted", with_bytes)

    segment_set = F.collect_set(
        F.struct("start", "windows", "anchor", "crowded")
    ).alias("wanted")
    grouped_df = segments.groupBy(*_PASSAGE_KEY_COLUMNS).agg(segment_set)
    joined_df = (
        passages.select(*_PASSAGE_KEY_COLUMNS, "bytes")
        .dropDuplicates(_PASSAGE_KEY_COLUMNS)
        .join(grouped_df, _PASSAGE_KEY_COLUMNS)
    )
    return joined_df.select(
        *DOCUMENT_KEY_COLUMNS, F.inline(let(F.col("bytes"), slice_segments))
    )


def _sorted_out(
    segments: DataFrame, shards: int, length: int, workspace: Workspace
) -> DataFrame:
    """Partition segments by anchor into at least ``shards`` shards and find duplicate windows."""
    cores = segments.sparkSession.sparkContext.defaultParallelism
    shards_per_task = min(
        math.ceil(shards / cores / TASKS_PER_CORE), MAX_SHARDS_PER_TASK
    )

    def split_by_shard(batches):
        for batch in batches:
            shard_ranges = np.unique(
                batch["shard"].to_numpy(), return_index=True, return_counts=True
            )
            for shard, start, size in zip(*shard_ranges):
                yield shard, batch.slice(start, size)

    def process_partition(batches):
        for _, shard_batches in groupby(
            split_by_shard(batches), key=lambda pair: pair[0]
        ):
            yield from _find_duplicate_windows(
                (batch for _, batch in shard_batches), length, workspace
            )

    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards_per_task)).alias("shard")
    partitioned_df = segments.repartition(math.ceil(shards / shards_per_task), "anchor")
    sorted_df = partitioned_df.select(
        shard, *_RUN_COLUMNS, "bytes"
    ).sortWithinPartitions("shard", *_RUN_COLUMNS)
    return sorted_df.mapInArrow(process_partition, _RUN_SCHEMA)


def _find_duplicate_windows(
    shard: Iterator[pa.RecordBatch], length: int, workspace: Workspace
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of duplicate windows in a shard. Its segments must be in corpus order."""
    text = AppendOnlyArray(workspace, np.uint8)
    is_window = AppendOnlyArray(workspace, bool)
    segment_metadata = {
        name: AppendOnlyArray(workspace, np.int64)
        for name in (*DOCUMENT_KEY_COLUMNS, "start", "offset")
    }
    for batch in pieces(shard):
        sizes = pc.binary_length(batch["bytes"]).to_numpy()
        offsets = lengths_to_offsets(sizes)
        for name, buffer in segment_metadata.items():
            buffer.append(
                text.length + offsets[:-1]
                if name == "offset"
                else batch[name].to_numpy()
            )
        is_window.append(
            np.arange(offsets[-1]) + length <= np.repeat(offsets[1:], sizes)
        )
        text.append(np.frombuffer(b"".join(batch["bytes"].to_pylist()), np.uint8))
    is_window.append([False])
    is_duplicate = is_window.written()
    suffix_array, lcp = build_suffix_array(
        text.written(), workspace, length, wanted=is_duplicate
    )
    _unmark_first_occurrences(is_duplicate, suffix_array, lcp, length, workspace)

    ids, versions, starts, offsets = (
        buffer.written() for buffer in segment_metadata.values()
    )
    for block in workspace.blocks(text.length):
        boundaries = (
            np.flatnonzero(np.diff(is_duplicate[block], prepend=False, append=False))
            + block.start
        )
        run_starts = boundaries[::2]
        run_ends = boundaries[1::2]
        idx = np.searchsorted(offsets, run_starts, side="right") - 1
        columns = [
            ids[idx],
            versions[idx],
            starts[idx] + run_starts - offsets[idx],
            run_ends - run_starts,
        ]
        yield pa.record_batch(columns, _RUN_COLUMNS)


def _unmark_first_occurrences(
    is_window: np.ndarray,
    order: np.ndarray,
    lcp: np.ndarray,
    length: int,
    workspace: Workspace,
) -> None:
    """Unmark the earliest window in each group of suffixes with a common ``length``-byte prefix."""
    sentinel = pending_first = len(is_window) - 1
    for block in workspace.blocks(len(order)):
        windows = np.where(is_window[order[block]], order[block], sentinel)
        group_starts = np.flatnonzero(np.append(True, lcp[block] < length))
        first_positions = np.minimum.reduceat(
            np.append(pending_first, windows), group_starts
        )
        is_window[first_positions[:-1]], pending_first = False, first_positions[-1]
    is_window[pending_first] = False


def _merge_runs_into_ranges(runs: DataFrame, length: int) -> DataFrame:
    """Merge each document's runs of windows into maximal byte ranges."""
    byte_range = F.struct(
        "start", (F.col("start") + F.col("windows") + length - 1).alias("end")
    )
    spans = F.col("spans")
    # Runs never share a window, so ranges that start later also end later.
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | (span.start > F.get(spans, i - 1).end)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | (F.get(spans, i + 1).start > span.end),
    )
    merged_ranges = F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )
    grouped_df = runs.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set(byte_range)).alias("spans")
    )
    return grouped_df.select(*DOCUMENT_KEY_COLUMNS, merged_ranges.alias("removed"))


def _strip_removed_ranges(text: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return text.substr((start + 1).cast("int"), (end - start).cast("int")).cast(
            "string"
        )

    starts = F.concat(F.array(F.lit(0)), F.col("removed.end"))
    ends = F.concat(F.col("removed.start"), F.array(F.length(text)))
    # Casting between binary and string preserves the underlying bytes.
    return F.concat_ws("", F.zip_with(starts, ends, slice_text)).cast("binary")
