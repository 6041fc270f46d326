"""Filter overlap analysis: what each filter removes under every ordering, from one aggregation.

Five filters have 32 subsets. Each document is encoded as a 32-bit survival bitmask, where bit s is
set if it passes all filters in subset s. A positional popcount gives the survivor count of every
subset, and all per-ordering metrics are differences of those counts. Tasks pre-aggregate locally,
so only 32 rows per part and batch are shuffled, regardless of the size of a part.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import lengths_to_offsets
from ledgerloom.llm.documents import WORD_PATTERN, named, text_or_empty
from ledgerloom.sources.scratch import materialize

NUM_SUBSETS = 32

# One truth table column per filter: bit s is set if the filter belongs to subset s.
MEMBERSHIP_MASKS = (0xAAAAAAAA, 0xCCCCCCCC, 0xF0F0F0F0, 0xFF00FF00, 0xFFFF0000)

STANDARD_FILTERS = "ABCDE"


def evaluate_standard_filters(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and ``source`` with failure flags for five common filters.

    A: fewer than 200 words. B: fewer than half of the words are distinct. C: more than 2% of the
    characters are A-Z. D: contains any of ``#$%&*|``. E: a document with a smaller id has the same
    text, compared by SHA-256.

    Null text is treated as empty, and long texts are not truncated. Identical input rows each
    produce an output row and are not flagged as duplicates of each other. Null ids are excluded
    from the id comparison. Other columns are ignored, and empty input yields empty output.
    """
    text, words = F.col("text"), F.col("words")
    texts_df = docs.select("doc_id", "source", text_or_empty().alias("text"))
    tokenized_df = texts_df.withColumn(
        "words", F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    )
    uppercase_count = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    flags_df = tokenized_df.select(
        "doc_id",
        "source",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (F.size(words) < 200).alias("A"),
        (2 * F.size(F.array_distinct(words)).cast("long") < F.size(words)).alias("B"),
        (50 * uppercase_count > F.length(text)).alias("C"),
        text.rlike("[#$%&*|]").alias("D"),
    )
    flags_df = materialize(flags_df)
    min_ids_df = flags_df.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(1).alias("first")
    )
    # Including doc_id in the join key spreads duplicate texts across tasks and avoids skew.
    joined_df = flags_df.join(min_ids_df, ["doc_id", "digest"], "left")
    return joined_df.withColumn("E", F.isnull("first") & F.isnotnull("doc_id")).drop(
        "digest", "first"
    )


def survival_bitmask(failure_flags: Sequence[Column]) -> Column:
    """Return a bitmask of the filter subsets a row passes. A null flag counts as a pass."""
    bitmask = all_subsets = F.lit(2**NUM_SUBSETS - 1)
    for failed, membership_mask in zip(failure_flags, MEMBERSHIP_MASKS):
        bitmask = bitmask.bitwiseAND(
            F.when(failed, F.lit(~membership_mask)).otherwise(all_subsets)
        )
    return bitmask


@dataclass(frozen=True)
class FilterAudit:
    """Survivor counts for every subset of a list of filters.

    ``survivors`` has one row per ``part`` and ``subset``, with a ``documents`` count and one count
    per label. Bit i of a subset corresponds to ``filters[i]``.
    """

    survivors: DataFrame
    filters: Sequence[str]
    labels: Sequence[str]

    @classmethod
    def of(
        cls,
        flags_df: DataFrame,
        filters: Sequence[str],
        part: Column,
        labels: Mapping[str, Column] | None = None,
    ) -> "FilterAudit":
        """Build an audit from up to five boolean columns that are true where a row fails a filter.

        A null part becomes the empty string, a null label is false, and duplicate rows all count.
        """
        if not 1 <= len(filters) <= len(MEMBERSHIP_MASKS):
            raise ValueError(f"an audit takes 1 to {len(MEMBERSHIP_MASKS)} filters")
        conditions = {"documents": F.lit(True), **(labels or {})}
        masks_df = flags_df.select(
            F.coalesce(part.cast("string"), F.lit("")).alias("part"),
            survival_bitmask([named(name) for name in filters]).alias("word"),
            *[
                flag.eqNullSafe(True).alias(f"flag{i}")
                for i, flag in enumerate(conditions.values())
            ],
        )
        schema = ", ".join(
            ["part string, subset int", *(f"{c} long" for c in masks_df.columns[2:])]
        )
        counts_df = masks_df.mapInArrow(_count_survivors, schema)
        sums = [
            F.sum(column).alias(name)
            for column, name in zip(masks_df.columns[2:], conditions)
        ]
        valid_df = counts_df.filter(F.col("subset") < 2 ** len(filters))
        return cls(
            valid_df.groupBy("part", "subset").agg(*sums), filters, list(labels or ())
        )

    def by_order(self, separator: str = "") -> DataFrame:
        """Return one row per part, ``filter_order`` and ``step``, including zero counts.

        ``kept`` counts the rows remaining after the step and ``removed`` the rows it dropped.
        ``redundant`` counts rows that fail the step's filter but were dropped earlier, and
        ``unique_fails`` rows that fail only that filter. ``<label>_lost`` counts the labeled rows
        dropped at this step. ``shapley`` sums the filter's removals over all orderings. Empty input
        yields empty output.
        """
        count_cols = ["documents", *self.labels]
        by_subset = F.sort_array(
            F.collect_list(F.struct("subset", *map(named, count_cols)))
        )
        steps_df = self.survivors.groupBy("part").agg(by_subset.alias("by_subset"))
        steps_df = steps_df.select("*", F.inline(self._steps()))

        def get_count(subset: Column | int, count_col: str = "documents") -> Column:
            return F.col("by_subset")[subset][count_col]

        applied = F.col("before")
        current = F.col("own")
        all_filters = 2 ** len(self.filters) - 1
        removed_counts = {
            c: get_count(applied, c) - get_count(applied + current, c)
            for c in count_cols
        }
        removed = removed_counts.pop("documents")
        filter_names = F.transform("sequence", lambda i: F.lit(list(self.filters))[i])
        return steps_df.select(
            "part",
            F.array_join(filter_names, separator).alias("filter_order"),
            "step",
            get_count(applied + current).alias("kept"),
            removed.alias("removed"),
            (get_count(0) - get_count(current) - removed).alias("redundant"),
            (get_count(all_filters - current) - get_count(all_filters)).alias(
                "unique_fails"
            ),
            *[count.alias(f"{label}_lost") for label, count in removed_counts.items()],
            F.sum(removed).over(Window.partitionBy("part", "own")).alias("shapley"),
        )

    def _steps(self) -> Column:
        """Return an array with one struct per step of every filter ordering.

        ``before`` is the subset of filters already applied, and ``own`` is the current filter's bit.
        """
        steps = [
            f"struct(array({', '.join(map(str, order))}) AS sequence, {step + 1} AS step,"
            f" {sum(2**i for i in order[:step])} AS before, {2**filter_idx} AS own)"
            for order in permutations(range(len(self.filters)))
            for step, filter_idx in enumerate(order)
        ]
        return F.expr(f"array({', '.join(steps)})")


def _count_survivors(batches):
    for batch in batches:
        parts, bitmasks, *flags = batch.columns
        parts, bitmasks = parts.dictionary_encode(), bitmasks.to_numpy().astype(
            np.uint32
        )
        part_ids, num_parts = parts.indices.to_numpy(), len(parts.dictionary)
        row_masks = [flag.to_numpy(zero_copy_only=False) for flag in flags]
        counts = [
            positional_popcount(bitmasks[mask], part_ids[mask], num_parts).ravel()
            for mask in row_masks
        ]
        part_idx, subset = np.divmod(
            np.arange(num_parts * NUM_SUBSETS, dtype=np.int32), NUM_SUBSETS
        )
        yield pa.record_batch(
            [parts.dictionary.take(part_idx), subset, *counts], batch.schema.names
        )


def positional_popcount(
    words: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    """Count the set bits at each position of the 32-bit ``words``, per group.

    A carry-save adder reduces three words to a sum of the same weight and a carry of twice the
    weight (Klarqvist et al., 2021). Only the single word remaining per group and weight is
    unpacked into bits.
    """
    counts = np.zeros((num_groups, NUM_SUBSETS), np.int64)
    weight = 1
    while len(words):
        order = groups.argsort(kind="stable")
        words, groups, carries = words[order], groups[order], [(words[:0], groups[:0])]
        while (sizes := np.bincount(groups, minlength=num_groups)).max() > 1:
            num_adders = -(-sizes // 3)
            inputs = np.zeros(3 * num_adders.sum(), np.uint32)
            inputs[
                np.arange(len(words))
                + lengths_to_offsets(3 * num_adders - sizes)[groups]
            ] = words
            a, b, c = inputs.reshape(-1, 3).T
            words, carry = a ^ b ^ c, a & b | (a ^ b) & c
            groups = np.repeat(np.arange(num_groups), num_adders)
            carries.append((carry[carry != 0], groups[carry != 0]))
        counts[groups] += weight * (words[:, None] >> np.arange(NUM_SUBSETS) & 1)
        (words, groups), weight = map(np.concatenate, zip(*carries)), 2 * weight
    return counts
