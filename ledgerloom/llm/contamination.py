"""Benchmark contamination detection using suffix arrays over the training corpus.

Each task splits its documents into shards of a few megabytes, builds a suffix array per shard, and
searches it for every suffix of the benchmark. The corpus is never shuffled. The benchmark is
broadcast in size-bounded blocks, with one pass over the corpus per block.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A null text has no
words, and long texts are never truncated. A benchmark has ``item_id`` and ``text`` columns. Ids are
cast to string, with null treated as empty, and rows that share an id form one item.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    TokenizedTexts,
    derive_columns,
    lengths_to_offsets,
    pieces,
)
from ledgerloom.llm.documents import pack_row, text_or_empty, unpack_row
from ledgerloom.llm.suffix_search import Matches, SuffixArray, offsets_with_separators
from ledgerloom.llm.terms import LETTERS_AND_DIGITS, split_terms
from ledgerloom.operators.ordering import with_prefix_sums_by_hash
from ledgerloom.sources.scratch import read_materialized, materialize_with_metrics

WINDOW_WORDS = 10

# Target size of a benchmark block; a block can exceed it by at most one item.
BLOCK_BYTES = 16 << 20

_OVERLAPS_SCHEMA = (
    "n_words long, longest_match long,"
    " overlaps array<struct<start: long, end: long, item_id: string>>"
)
_LONGEST_MATCH_SCHEMA = "item_id string, offset long, length long, occurrences long, doc_id long, position long"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find spans matching ``window`` consecutive words of an item, or all of a shorter item.

    Adds ``n_words``; ``overlaps``, the sorted maximal word ranges covered by each item; ``n_hit``,
    the number of words in any range; ``item_ids``, sorted; and ``longest_match``, the word count of
    the longest verbatim match. Existing columns with these names are replaced; others pass through.

    Results depend only on a row's text, so null ids and duplicate rows need no special handling.
    An empty corpus produces no rows, and an empty benchmark produces no overlaps.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    input_df = docs.select(pack_row(), text_or_empty().alias("text"))
    checkpoint = None
    blocks = _split_benchmark(benchmark, block_bytes)
    for block in blocks:
        items_bc = _Items.broadcast(block)
        init_task = partial(_make_overlap_finder, items_bc, window)
        overlaps_df = derive_columns(
            input_df, F.col("text"), init_task, _OVERLAPS_SCHEMA, drop=("text",)
        )
        if checkpoint:
            overlaps_df = overlaps_df.select(
                "row",
                "n_words",
                F.greatest("longest_match", "longest_before").alias("longest_match"),
                F.concat("overlaps", "overlaps_before").alias("overlaps"),
            )
        if block is not blocks[-1]:
            stale_checkpoint = checkpoint
            checkpoint = materialize_with_metrics(overlaps_df)
            items_bc.destroy()
            if stale_checkpoint:
                stale_checkpoint.discard()
            input_df = checkpoint.rows.selectExpr(
                "row",
                "row.text",
                "longest_match longest_before",
                "overlaps overlaps_before",
            ).withColumn("text", text_or_empty())
    item_ids = F.sort_array(F.array_distinct("overlaps.item_id"))
    overlaps_df = overlaps_df.withColumn("overlaps", F.sort_array("overlaps"))
    overlaps_df = overlaps_df.withColumns(
        {"n_hit": _count_covered_words(F.col("overlaps")), "item_ids": item_ids}
    )
    return unpack_row(
        overlaps_df, "n_words", "overlaps", "n_hit", "item_ids", "longest_match"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by ``find_overlaps``, preserving the input columns."""
    overlaps_df = find_overlaps(
        docs.select(F.struct("*").alias("given"), "text"), benchmark, window
    )
    return overlaps_df.filter(F.col("n_hit") == 0).select("given.*")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find the longest verbatim corpus match starting at each word of each benchmark item.

    Returns one row per ``item_id`` and ``offset`` with the match ``length``, its ``occurrences``,
    and the ``doc_id`` and word ``position`` of the first occurrence (null ids last). Words absent
    from the corpus have no row, and duplicate documents are counted separately.
    """
    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    first_occurrence = F.min(F.struct(F.isnull("doc_id"), "doc_id", "position")).alias(
        "place"
    )
    block_results = []
    for block in _split_benchmark(benchmark, block_bytes):
        items_bc = _Items.broadcast(block)
        shard_matches_df = texts_df.mapInArrow(
            partial(_longest_matches_per_shard, items_bc), _LONGEST_MATCH_SCHEMA
        )
        by_length = shard_matches_df.groupBy("item_id", "offset", "length")
        block_results.append(
            materialize_with_metrics(
                by_length.agg(
                    F.sum("occurrences").alias("occurrences"), first_occurrence
                )
            )
        )
        items_bc.destroy()
    longest_match = F.max(
        F.struct("length", "occurrences", "place.doc_id", "place.position")
    ).alias("best")
    matches_df = (
        read_materialized(block_results).groupBy("item_id", "offset").agg(longest_match)
    )
    return matches_df.select("item_id", "offset", "best.*")


@dataclass(frozen=True)
class _Items:
    """The item ids and tokenized texts of one benchmark block."""

    ids: pa.Array
    words: TokenizedTexts

    @staticmethod
    def broadcast(block: DataFrame) -> Broadcast:
        """Broadcast plain arrays only: unlike tasks, broadcasts do not ship class definitions."""
        ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
        words = split_terms(texts, LETTERS_AND_DIGITS)
        return block.sparkSession.sparkContext.broadcast((ids, *words))

    @classmethod
    def received(cls, items_bc: Broadcast) -> "_Items":
        ids, *words = items_bc.value
        return cls(ids, TokenizedTexts(*words))

    def holding(self, starts: np.ndarray) -> np.ndarray:
        """Return the index of the item containing each suffix start position."""
        return (
            np.searchsorted(offsets_with_separators(self.words), starts, side="right")
            - 1
        )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split distinct items into blocks by cumulative size; empty input gives one empty block."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items_df = benchmark.select(item_id, text_or_empty().alias("text")).distinct()
    item_bytes = F.octet_length("item_id").cast("long") + F.octet_length("text") + 1
    offsets_df = with_prefix_sums_by_hash(
        items_df, F.xxhash64(*items_df.columns), items_df.columns, [], before=item_bytes
    )
    block = F.expr(f"before DIV {block_bytes}")
    materialized = materialize_with_metrics(offsets_df, blocks=F.collect_set(block))
    block_ids = sorted(materialized.metrics["blocks"]) or [0]
    return [
        materialized.rows.filter(block == block_id).select(*items_df.columns)
        for block_id in block_ids
    ]


def _make_overlap_finder(block: Broadcast, window: int):
    items = _Items.received(block)
    window_sizes = np.minimum(np.diff(items.words.bounds), window)

    def find_shard_overlaps(texts: pa.Array) -> list:
        words = split_terms(texts, LETTERS_AND_DIGITS)
        shard = SuffixArray(words)
        matches = shard.search(items.words)
        matches = matches.take(
            matches.length >= window_sizes[items.holding(matches.start)]
        )
        item_idx, start, end = _covered_ranges(shard, matches, items, window_sizes)
        text_idx, first_word = shard.locate(start)
        fields = {"start": first_word, "end": first_word + end - start}
        ranges = pa.record_batch(
            fields | {"item_id": items.ids.take(item_idx)}
        ).to_struct_array()
        offsets = lengths_to_offsets(
            np.bincount(text_idx, minlength=len(texts))
        ).astype(np.int32)
        longest = _longest_match_per_text(shard, matches, len(texts))
        return [
            np.diff(words.bounds),
            longest,
            pa.ListArray.from_arrays(offsets, ranges),
        ]

    return find_shard_overlaps


def _covered_ranges(
    shard: SuffixArray, matches: Matches, items: _Items, window_sizes: np.ndarray
) -> np.ndarray:
    """Merge each item's matched windows into maximal (item, start, end) ranges, sorted by start."""
    widest = matches.take(np.unique(matches.start, return_index=True)[1])
    item_idx, low, high = np.unique(
        [items.holding(widest.start), widest.low, widest.high], axis=1
    )
    offsets = lengths_to_offsets(high - low)
    start = shard.order[
        np.arange(offsets[-1]) + np.repeat(low - offsets[:-1], high - low)
    ]
    item_idx = np.repeat(item_idx, high - low)
    start = start[np.lexsort((start, item_idx))]
    end = start + window_sizes[item_idx]
    is_range_start = np.ones(len(start), bool)
    is_range_start[1:] = (item_idx[1:] != item_idx[:-1]) | (start[1:] > end[:-1])
    ranges = np.array(
        [
            item_idx[is_range_start],
            start[is_range_start],
            end[np.roll(is_range_start, -1)],
        ]
    )
    return ranges[:, ranges[1].argsort()]


def _longest_match_per_text(
    shard: SuffixArray, matches: Matches, num_texts: int
) -> np.ndarray:
    match_lengths = np.zeros(len(shard.order), np.int32)
    longest = np.zeros(num_texts, np.int64)
    for length, low, high in np.unique(matches[1:], axis=1).T.tolist():
        match_lengths[low:high] = length
    suffix_idx = np.flatnonzero(match_lengths)
    np.maximum.at(
        longest, shard.locate(shard.order[suffix_idx])[0], match_lengths[suffix_idx]
    )
    return longest


def _longest_matches_per_shard(block: Broadcast, batches):
    items = _Items.received(block)
    for chunk in pieces(batches):
        chunk = chunk.sort_by("doc_id")
        shard = SuffixArray(split_terms(chunk["text"], LETTERS_AND_DIGITS))
        longest_first = shard.search(items.words).take(slice(None, None, -1))
        matches = longest_first.take(
            np.unique(longest_first.start, return_index=True)[1]
        )
        ranges, range_idx = np.unique(
            [matches.low, matches.high], axis=1, return_inverse=True
        )
        first_positions = np.minimum.reduceat(
            np.append(shard.order, 0), ranges.T.ravel()
        )[::2]
        text_idx, position = shard.locate(first_positions[range_idx])
        item_idx = items.holding(matches.start)
        yield pa.record_batch(
            {
                "item_id": items.ids.take(item_idx),
                "offset": matches.start
                - offsets_with_separators(items.words)[item_idx],
                "length": matches.length,
                "occurrences": matches.high - matches.low,
                "doc_id": chunk["doc_id"].take(text_idx),
                "position": position,
            }
        )


def _count_covered_words(overlaps: Column) -> Column:
    """Count the words in the union of the ranges, which must be sorted by start."""

    def add_range(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        new_words = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    return F.aggregate(
        overlaps, F.expr("named_struct('words', 0L, 'end', 0L)"), add_range
    ).words
