"""Vocabulary divergence between a language's sources, and each source's most distinctive terms.

A *stripe* (Lin and Dyer, 2010) holds the statistics for one term in one language: its document
frequency and its count in each source. Tasks pre-aggregate their documents into a hash table of
stripes and spill it whenever it is full. A single shuffle merges stripes by key, so even the most
frequent term costs one row per spill. A merged stripe holds the counts for all sources, so its
contribution to every divergence can be computed without joining sources.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import lengths_to_offsets, pieces
from ledgerloom.llm.terms import LETTERS, split_terms
from ledgerloom.operators.joins import join_dimension, union_by_name
from ledgerloom.sources.scratch import materialize

# Probabilities are fixed-point integers scaled by 1000 ** DIGIT_GROUPS, i.e. in billionths.
DIGIT_GROUPS = 3

# Per-task limits: counts buffered before a spill, and cells (terms x sources) held per bucket.
COUNTS_PER_SPILL = 1_000_000
CELLS_PER_BUCKET = 2_000_000

# Minimum terms per bucket when distributing a language across all tasks.
MIN_TERMS = 200

_STRIPE_SCHEMA = "lang string, term string, documents long, sources array<string>, counts array<long>"
_CONTRIBUTION_SCHEMA = (
    "lang string, source string, part string, item string, value long"
)


@dataclass(frozen=True)
class TermStripes:
    """Merged ``stripes`` for the retained terms, and the distinct (lang, source) ``groups``."""

    stripes: DataFrame
    groups: DataFrame

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        least_documents: int = 3,
        counts_per_spill: int = COUNTS_PER_SPILL,
    ) -> "TermStripes":
        """Count the terms that appear in at least ``least_documents`` documents of their language.

        Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A null ``text``,
        ``lang`` or ``source`` is treated as empty, long texts are not truncated, and duplicate rows
        are counted separately. Other columns are ignored.
        """
        input_df = docs.select(
            *[_string_or_empty(name) for name in ("lang", "source", "text")]
        )
        partial_df = input_df.mapInArrow(
            partial(_aggregate_documents, limit=counts_per_spill), _STRIPE_SCHEMA
        )
        sorted_df = partial_df.repartition("term", "lang").sortWithinPartitions(
            "term", "lang"
        )
        merged_df = sorted_df.mapInArrow(
            partial(_merge_sorted_stripes, least=least_documents), _STRIPE_SCHEMA
        )
        return cls(materialize(merged_df), input_df.select("lang", "source").distinct())

    def divergences(
        self, top_terms: int = 200, bucket_cells: int = CELLS_PER_BUCKET
    ) -> DataFrame:
        """Compute exact ``part``, ``item``, ``value`` and ``rank`` per ``lang`` and ``source``.

        Given V retained terms with N total occurrences in a group, a term with count c has the
        add-one smoothed probability p = 1 + floor(10^9 (c + 1) / (N + V)). Against a reference q it
        contributes floor((p - q)^2 / q) to the Pearson chi-square divergence. Part 'pair' sums this
        over all terms for each other source. Part 'term' lists the ``top_terms`` terms that occur
        in the source and are most overrepresented relative to the whole language.

        Ties are broken by item in ascending UTF-8 byte order. A group with no terms still gets its
        'pair' rows, and empty input produces empty output.
        """
        languages_df = self._languages(bucket_cells)
        headers_df = languages_df.selectExpr(
            "lang AS language",
            "terms",
            "sources AS totals",
            "explode(sequence(0L, buckets - 1)) AS number",
        )
        bucketed_df = join_dimension(
            self.stripes, languages_df.select("lang", "buckets"), "lang"
        )
        bucketed_df = bucketed_df.withColumn(
            "bucket", F.expr("pmod(xxhash64(term), buckets)")
        ).drop("buckets")
        cogrouped = bucketed_df.groupBy("lang", "bucket").cogroup(
            headers_df.groupBy("language", "number")
        )
        contributions_df = cogrouped.applyInArrow(
            lambda stripes, header: _compute_contributions(stripes, header, top_terms),
            _CONTRIBUTION_SCHEMA,
        )
        contributions_df = materialize(contributions_df)

        rank_window = Window.partitionBy("lang", "source").orderBy(
            F.desc("value"), "item"
        )
        rank = F.row_number().over(rank_window)
        pairs = contributions_df.filter("part = 'pair'").groupBy(
            "lang", "source", "part", "item"
        )
        pairs = pairs.agg(F.sum("value").alias("value")).withColumn("rank", rank)
        terms = contributions_df.filter("part = 'term'").withColumn("rank", rank)
        return union_by_name([pairs, terms.filter(F.col("rank") <= top_terms)])

    def _languages(self, bucket_cells: int) -> DataFrame:
        """Compute each language's ``terms`` count, ``sources`` with totals, and ``buckets``."""
        counts_df = self.stripes.select(
            "lang", F.posexplode(F.arrays_zip("sources", "counts"))
        )
        counts_df = counts_df.selectExpr(
            "lang", "col.sources source", "col.counts total", "pos = 0 opens"
        )
        by_source = union_by_name([counts_df, self.groups]).groupBy("lang", "source")
        source_totals_df = by_source.agg(
            F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
            F.count_if("opens").alias("terms"),
        )
        languages_df = source_totals_df.groupBy("lang").agg(
            F.sum("terms").alias("terms"),
            F.sort_array(F.collect_list(F.struct("source", "total"))).alias("sources"),
        )
        num_partitions = self.stripes.sparkSession.conf.get(
            "spark.sql.shuffle.partitions"
        )
        min_buckets_sql = f"least(terms DIV {MIN_TERMS} + 1, {num_partitions})"
        num_buckets = F.expr(
            f"greatest(terms * size(sources) DIV {bucket_cells} + 1, {min_buckets_sql})"
        )
        return materialize(languages_df.withColumn("buckets", num_buckets))


def _string_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def _build_stripes(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Build one stripe per term and (lang, source) group in a chunk of documents."""
    words = split_terms(chunk["text"], LETTERS)
    (lang_idx, _), (source_idx, sources) = _dictionary_encode(
        chunk["lang"]
    ), _dictionary_encode(chunk["source"])
    _, first_row, group_idx = np.unique(
        lang_idx * len(sources) + source_idx, True, True
    )
    group_order = group_idx.argsort()
    doc_idx = np.repeat(group_order.argsort(), np.diff(words.bounds))
    term_doc_keys, counts = np.unique(
        words.codes * len(chunk) + doc_idx, return_counts=True
    )
    term_idx = term_doc_keys // len(chunk)
    group_idx = group_idx[group_order][term_doc_keys % len(chunk)]
    starts = np.flatnonzero(np.diff(term_idx * len(chunk) + group_idx, prepend=-1))
    group_rows = first_row[group_idx[starts]]
    singleton_offsets = np.arange(len(starts) + 1, dtype=np.int32)
    return pa.record_batch(
        {
            "lang": chunk["lang"].take(group_rows),
            "term": words.distinct.cast(pa.binary())
            .view(pa.string())
            .take(term_idx[starts]),
            "documents": np.diff(starts, append=len(term_idx)),
            "sources": pa.ListArray.from_arrays(
                singleton_offsets, chunk["source"].take(group_rows)
            ),
            "counts": pa.ListArray.from_arrays(
                singleton_offsets, np.add.reduceat(counts, starts)
            ),
        }
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the unique keys, the inverse indices, and the exact sum for each key."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    sums = np.zeros(len(unique_keys), np.int64)
    np.add.at(sums, inverse, values)
    return unique_keys, inverse, sums


def _merge_stripes(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Sum stripes by language and term."""
    stripes = pa.concat_batches(batches)
    (lang_idx, langs), (term_idx, terms) = _dictionary_encode(
        stripes["lang"]
    ), _dictionary_encode(stripes["term"])
    keys, stripe_idx, doc_counts = _sum_by_key(
        term_idx * len(langs) + lang_idx, stripes["documents"].to_numpy()
    )
    source_idx, sources = _dictionary_encode(stripes["sources"].flatten())
    parent_idx = np.repeat(stripe_idx, stripes["counts"].value_lengths().to_numpy())
    cell_keys, _, counts = _sum_by_key(
        parent_idx * len(sources) + source_idx, stripes["counts"].flatten().to_numpy()
    )
    offsets = lengths_to_offsets(np.bincount(cell_keys // len(sources))).astype(
        np.int32
    )
    columns = [
        langs.take(keys % len(langs)),
        terms.take(keys // len(langs)),
        doc_counts,
        pa.ListArray.from_arrays(offsets, sources.take(cell_keys % len(sources))),
        pa.ListArray.from_arrays(offsets, counts),
    ]
    return pa.record_batch(columns, schema=stripes.schema)


def _aggregate_documents(batches, limit: int) -> Iterator[pa.RecordBatch]:
    def buffer_size() -> int:
        return sum(len(batch["counts"].values) for batch in buffer)

    buffer = []
    for chunk in pieces(batches):
        buffer.append(_build_stripes(chunk))
        if buffer_size() >= limit:
            buffer = [_merge_stripes(buffer)]
            if buffer_size() >= limit // 2:
                yield buffer.pop()
    if buffer_size():
        yield _merge_stripes(buffer)
    pa.default_memory_pool().release_unused()


def _merge_sorted_stripes(batches, least: int) -> Iterator[pa.RecordBatch]:
    """Merge sorted stripes batch by batch; only the last key can continue into the next batch."""
    pending = []
    for batch in batches:
        merged = _merge_stripes([*pending, batch])
        is_last_key = pc.and_(
            *(pc.equal(merged[key], batch[key][-1]) for key in ("lang", "term"))
        )
        pending = [merged.filter(is_last_key)]
        yield merged.filter(
            pc.and_not(pc.greater_equal(merged["documents"], least), is_last_key)
        )
    for last_stripe in pending:
        yield last_stripe.filter(pc.greater_equal(last_stripe["documents"], least))


def smoothed_probabilities(
    counts: np.ndarray, totals: np.ndarray | int, vocab_size: int
) -> np.ndarray:
    """Return add-one smoothed probabilities in billionths, by long division to avoid overflow."""
    quotient, remainder = 0, counts + 1
    for _ in range(DIGIT_GROUPS):
        digits, remainder = np.divmod(
            1000 * remainder, np.maximum(totals + vocab_size, 1)
        )
        quotient = 1000 * quotient + digits
    return 1 + quotient


def _chi_square_terms(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def _compute_contributions(
    stripes: pa.Table, header: pa.Table, top_terms: int
) -> pa.Table:
    """Compute one bucket's contribution to each source pair, and its top terms per source.

    All terms absent from a source have the same smoothed probability, so the cost scales with the
    nonzero counts rather than with every term of every pair.
    """
    source_totals = header["totals"][0].values
    vocab_size = header["terms"][0].as_py()
    sources = source_totals.field("source")
    totals = source_totals.field("total").to_numpy()
    stripes = stripes.sort_by("term").combine_chunks()
    term_idx = np.repeat(
        np.arange(len(stripes)), pc.list_value_length(stripes["counts"]).to_numpy()
    )
    source_idx = pc.index_in(pc.list_flatten(stripes["sources"]), sources).to_numpy()
    counts = pc.list_flatten(stripes["counts"]).to_numpy()

    absent_probs = smoothed_probabilities(np.zeros_like(totals), totals, vocab_size)
    lang_probs = smoothed_probabilities(
        _sum_by_key(term_idx, counts)[2], totals.sum(), vocab_size
    )
    source_probs = np.tile(absent_probs, (len(stripes), 1))
    source_probs[term_idx, source_idx] = smoothed_probabilities(
        counts, totals[source_idx], vocab_size
    )
    is_present = np.zeros(source_probs.shape, bool)
    is_present[term_idx, source_idx] = True

    def build_table(
        part: str, source_names: pa.Array, items: pa.Array, values: np.ndarray
    ) -> pa.Table:
        lang, part = (
            pa.repeat(scalar, len(values)) for scalar in (header["language"][0], part)
        )
        return pa.table(
            dict(lang=lang, source=source_names, part=part, item=items, value=values)
        )

    pair_sums = np.zeros((len(sources), len(sources)), np.int64)
    tables = []
    num_absent = (~is_present).sum(axis=0)
    for i in range(len(sources)):
        term_rows = np.flatnonzero(is_present[:, i])
        p = source_probs[term_rows, i]
        is_absent = ~is_present[term_rows]
        num_absent_in_both = num_absent - is_absent.sum(axis=0)
        pair_sums[i] += _chi_square_terms(p[:, None], source_probs[term_rows]).sum(
            axis=0
        )
        pair_sums[i] += (
            _chi_square_terms(absent_probs[i], absent_probs) * num_absent_in_both
        )
        pair_sums[:, i] += _chi_square_terms(absent_probs, p[:, None]).sum(
            axis=0, where=is_absent
        )

        term_rows = term_rows[p > lang_probs[term_rows]]
        values = _chi_square_terms(source_probs[term_rows, i], lang_probs[term_rows])
        top_idx = np.argsort(-values, kind="stable")[:top_terms]
        source_column = pa.repeat(sources[i], len(top_idx))
        tables.append(
            build_table(
                "term",
                source_column,
                stripes["term"].take(term_rows[top_idx]),
                values[top_idx],
            )
        )
    i, j = np.nonzero(~np.eye(len(sources), dtype=bool))
    tables.append(
        build_table("pair", sources.take(i), sources.take(j), pair_sums[i, j])
    )
    return pa.concat_tables(tables).combine_chunks()
