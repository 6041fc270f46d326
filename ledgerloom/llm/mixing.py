"""Mix sources to target weights using a low-discrepancy schedule.

For each epoch, a source's documents are shuffled, concatenated and split into blocks with a fixed
word count. The mix is a sequence of slots, one per block. Slot i maps to the golden-ratio point
i * 0.618... mod 1 and is assigned to the source whose cumulative weight interval contains that
point; a source's r-th slot receives its r-th block. Source proportions therefore hold in every
contiguous range of the mix as well as overall. Only built-in Spark expressions are used, and no
step collects an entire source into a single task.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    WORD_PATTERN,
    document_key,
    null_last_key,
    pack_row,
    text_or_empty,
    unpack_row,
)
from ledgerloom.operators.joins import join_dimension
from ledgerloom.operators.ordering import (
    with_bucketed_prefix_sums,
    get_bucket_count,
    with_prefix_sums,
    with_prefix_sums_by_hash,
)
from ledgerloom.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
)

GOLDEN_RATIO = (math.sqrt(5) - 1) / 2

# Bin width that turns the range join between points and sources into an equi-join.
POINTS_PER_CELL = 64


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a weighted mix of sources.

    ``sources`` holds each source's ``source_size`` and ``target``. Each row of ``pieces`` is a
    document segment of ``words`` words, starting at ``first_word`` and placed at word ``offset``
    within ``slot``.
    """

    sized: DataFrame
    sources: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return one row per input row with the number of words ``taken``, including repeats."""
        words_taken = self.pieces.groupBy("number").agg(F.sum("words").alias("taken"))
        doc_usage = self.sized.join(words_taken, "number", "left").fillna({"taken": 0})
        return join_dimension(doc_usage, self.sources, "key").select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the sampled ``docs`` with all their columns, once per occurrence, in mix order.

        Documents are not truncated, so a source may exceed its target by part of its last document.
        """
        join_keys = ["key", *DOCUMENT_KEY_COLUMNS]
        occurrences = self.pieces.filter(F.col("first_word") == 0).select(
            *join_keys, "slot", "offset"
        )
        packed_docs = docs.select(
            pack_row(), _source_key(), *document_key()
        ).dropDuplicates(join_keys)
        return unpack_row(
            packed_docs.join(occurrences, join_keys).orderBy("slot", "offset")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, using each ``source``'s ``weight``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed among the
    other sources by weight. Each source contributes its target, rounded to the nearest word. The
    plan is deterministic for the same rows and seed.

    A null source is treated like any other; sources without a positive weight are excluded. Null
    and empty texts have no words and are never sampled, and long texts span multiple blocks.
    Duplicate rows count as separate documents, and ``doc_id`` may be null. Other columns are
    ignored, and empty input produces an empty mix.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    row_id = F.monotonically_increasing_id().alias("number")
    doc_sizes = materialize(
        docs.select(
            "doc_id", "source", _source_key(), *document_key(), word_count, row_id
        )
    )
    quotas = _compute_source_targets(doc_sizes, weights, share, max_epochs).withColumn(
        "quota", F.round("target").cast("long")
    )
    quotas = quotas.withColumn("blocks", _ceil_div(F.col("quota"), F.lit(block_words)))
    sources = materialize_with_metrics(
        with_prefix_sums(quotas, "key", first_point=F.col("blocks")),
        slots=F.sum("blocks"),
    )
    blocks = _build_source_blocks(doc_sizes, sources.rows, block_words, seed)
    return MixPlan(
        doc_sizes, sources.rows, blocks.join(_schedule_slots(sources), ["key", "block"])
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct().select("source", _source_key())
    cycle_index = (F.col("place") % len(cycle)).cast("int")
    weight = F.array(*[F.lit(float(value)) for value in cycle])[cycle_index]
    return with_prefix_sums(sources, "key", place=F.lit(1)).select(
        "source", weight.alias("weight")
    )


def golden_ratio_stride(num_slots: int) -> int:
    """Return an integer stride that approximates the golden ratio modulo ``num_slots``.

    A stride coprime with ``num_slots`` visits every point once, so each source gets exactly its
    number of slots. Among the nearest coprime strides, the one with the smallest continued fraction
    terms distributes the points most evenly, as the golden ratio itself does.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(num_slots * GOLDEN_RATIO)
    candidates = sorted(
        range(max(ideal_stride - 64, 1), ideal_stride + 65),
        key=lambda stride: abs(stride - ideal_stride),
    )
    return min(
        [stride for stride in candidates if math.gcd(stride, num_slots) == 1][:16],
        key=sum_continued_fraction_terms,
    )


def _source_key() -> Column:
    return null_last_key(F.col("source")).alias("key")


def _int_div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _ceil_div(dividend: Column, divisor: Column) -> Column:
    return _int_div(dividend + divisor - 1, divisor)


def _explode_intervals(start: Column, end: Column, width: int) -> Column:
    """Emit the index of each bin of size ``width`` overlapping the non-empty range [start, end)."""
    return F.explode(
        F.sequence(_int_div(start, F.lit(width)), _int_div(end - 1, F.lit(width)))
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target word count by water-filling: min(weight * level, cap)."""
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    source_weights = weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = source_sizes.join(source_weights, "key", "left").withColumn(
        "weight", F.greatest(weight, F.lit(0.0))
    )
    sources = materialize_with_metrics(
        sources, words=F.sum("source_size"), weight=F.sum(weight)
    )
    total_words, total_weight = (
        sources.metrics[name] or 0 for name in ("words", "weight")
    )
    # Sources reach their cap in order of cap / weight. For each source, assuming all earlier ones
    # are capped gives a candidate level for the rest. The true level is the maximum candidate.
    weighted_sources = sources.rows.filter(weight > 0).withColumn(
        "order", F.struct(cap / weight, "key")
    )
    capped_totals = with_prefix_sums(
        weighted_sources, "order", dry_words=cap, dry_weight=weight
    )
    candidate_level = F.try_divide(
        share * total_words - F.col("dry_words"), total_weight - F.col("dry_weight")
    )
    level = capped_totals.agg(F.max(candidate_level)).first()[0] or 0.0
    return sources.rows.withColumn(
        "target", F.least(cap.cast("double"), level * weight)
    )


def _schedule_slots(sources: MaterializedResult) -> DataFrame:
    """Assign each ``slot`` a source and a ``block`` index within that source."""
    num_slots = sources.metrics["slots"] or 0
    slot, start = F.col("slot"), F.col("first_point")
    end = start + F.col("blocks")
    point = (
        slot.cast("decimal(19,0)") * golden_ratio_stride(num_slots) % max(num_slots, 1)
    ).cast("long")
    slots = (
        sources.rows.sparkSession.range(num_slots)
        .toDF("slot")
        .withColumn("point", point)
    )
    slots = slots.withColumn("cell", _int_div(F.col("point"), F.lit(POINTS_PER_CELL)))
    source_cells = sources.rows.filter(F.col("blocks") > 0).select(
        "key",
        start,
        "blocks",
        _explode_intervals(start, end, POINTS_PER_CELL).alias("cell"),
    )
    assigned_slots = slots.join(source_cells, "cell").filter(
        F.col("point").between(start, end - 1)
    )
    bucket = _int_div(
        slot, F.lit(num_slots // get_bucket_count(assigned_slots) + 1)
    ).alias("_slice")
    bucketed_slots = assigned_slots.select("slot", "key", bucket)
    return with_bucketed_prefix_sums(
        bucketed_slots, ["slot"], ["key"], {"block": F.lit(1)}
    )


def _build_source_blocks(
    doc_sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Split each source's documents into per-block segments, reshuffling for every epoch."""
    size = F.col("size")
    quota = F.col("quota")
    start = F.col("begin")
    active_sources = sources.filter(quota > 0).select("key", "source_size", "quota")
    last_epoch = _int_div(quota - 1, F.col("source_size"))
    doc_epochs = join_dimension(
        doc_sizes.filter(size > 0), active_sources, "key"
    ).withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
    shuffle_key = F.xxhash64(F.lit(seed).cast("long"), "epoch", *DOCUMENT_KEY_COLUMNS)
    doc_offsets = with_prefix_sums_by_hash(
        doc_epochs,
        shuffle_key,
        [*DOCUMENT_KEY_COLUMNS, "number"],
        ["key", "epoch"],
        begin=size,
    )
    doc_offsets = doc_offsets.withColumn(
        "begin", F.col("epoch") * F.col("source_size") + start
    )
    end = F.least(start + size, quota)
    segments = doc_offsets.filter(start < quota).withColumn(
        "block", _explode_intervals(start, end, block_words)
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest(start, block_start)
    return segments.select(
        *["doc_id", "source", "key", *DOCUMENT_KEY_COLUMNS, "number", "epoch", "block"],
        (segment_start - block_start).alias("offset"),
        (segment_start - start).alias("first_word"),
        (F.least(end, block_start + block_words) - segment_start).alias("words"),
    )
