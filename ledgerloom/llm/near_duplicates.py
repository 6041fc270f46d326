"""Exact Jaccard similarity join on word shingles, using adaptive prefix filtering.

Each document's shingles are sorted in one global order, rarest first. If at most ``slack`` of a
document's shingles can be absent from a similar document, then their prefixes of slack + m shingles
have at least m in common (Wang, Li and Feng, "Can We Beat the Prefix Filtering?", 2012). A longer
prefix scans more postings but yields fewer candidates, so each document uses the m with the lowest
estimated cost.

Near-duplicate clusters are the connected components of the similarity graph, which can be found
without computing every edge. Identical sets are deduplicated first. Next, the documents in each
shingle's posting list are compared with a single leader, which connects a group of near duplicates
in linear work. Finally, all candidate pairs still in different clusters are checked, so no
connection is missed. Shingles are compared by 58-bit hashes.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.graph.undirected import connected_components, with_component_root
from ledgerloom.llm.batches import (
    derive_columns,
    split_lowercase_words,
    lengths_to_offsets,
    pieces,
)
from ledgerloom.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    let,
    pack_row,
    text_or_empty,
    unpack_row,
)
from ledgerloom.llm.frequent import get_most_frequent
from ledgerloom.operators.joins import (
    join_dimension,
    prefilter_by_broadcast,
    union_by_name,
)
from ledgerloom.sources.scratch import (
    MaterializedResult,
    materialize,
    read_materialized,
    materialize_with_metrics,
)

# The global order tracks a bounded number of frequent shingles in a fixed-size hash table. This is
# only an optimisation: any order gives the same result.
MAX_FREQUENT_SHINGLES = 500_000
FREQUENCY_TABLE_SIZE = 1 << 23
HASH_BITS = 58

# Shingles of slack required for each one-shingle extension of a prefix.
SLACK_PER_EXTRA_MATCH = 3

# Posting lists are split into blocks of this size, so no single task handles a whole long list.
BLOCK_SIZE = 256

# At or below this many unresolved pairs per posting, checking them all is cheaper than another
# round of leader comparisons.
PAIRS_PER_ENTRY = 4


@dataclass(frozen=True)
class NearDuplicates:
    """Similarity join result: ``links`` are the edges that connect ``members`` into clusters."""

    members: DataFrame
    links: DataFrame
    every_link: bool

    def classes(self) -> DataFrame:
        """Return each input row's cluster size and ``component_id`` (the minimum ``doc_id``)."""
        cluster_stats = self.members.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), F.count("*").alias("component_size")
        )
        members_with_stats = join_dimension(self.members, cluster_stats, "root")
        return members_with_stats.select(
            "doc_id", "n_shingles", "component_id", "component_size"
        )

    def pairs(self) -> DataFrame:
        """Return verified pairs and their similarity; identical sets use their minimum ``doc_id``.

        Unless ``every_link`` is set, this is a subset of pairs sufficient to connect each cluster.
        """
        node_doc_ids = self.members.groupBy("node").agg(F.min("doc_id").alias("doc_id"))
        doc_pairs = join_dimension(
            join_dimension(self.links, node_doc_ids, "node"),
            node_doc_ids.toDF("other", "other_id"),
            "other",
        )
        return doc_pairs.select("doc_id", "other_id", "similarity")

    def link_counts(self) -> DataFrame:
        """Return ``n_links`` per input row: the number of other identical or similar rows."""
        if not self.every_link:
            raise ValueError(
                "links can only be counted after a join with every_link=True"
            )
        duplicate_counts = self.members.groupBy("node").count()
        directed_edges = self.links.selectExpr(
            "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbour_counts = join_dimension(
            directed_edges, duplicate_counts.toDF("other", "count"), "other"
        )
        link_count = (F.sum("count") - 1).alias("n_links")
        totals = (
            union_by_name([duplicate_counts, neighbour_counts])
            .groupBy("node")
            .agg(link_count)
        )
        return join_dimension(self.members, totals, "node").select("doc_id", "n_links")

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate the joined ``docs`` to the first row of each cluster, keeping all columns."""
        first_keys = self.members.groupBy("root").agg(
            F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first")
        )
        packed_docs = docs.select(pack_row(), *document_key()).dropDuplicates(
            DOCUMENT_KEY_COLUMNS
        )
        return unpack_row(
            packed_docs.join(
                first_keys.select("first.*"), DOCUMENT_KEY_COLUMNS, "left_semi"
            )
        )


def jaccard_join(
    docs: DataFrame, words: int = 5, similarity: float = 0.8, every_link: bool = False
) -> NearDuplicates:
    """Link documents whose lower-cased ``words``-word shingle sets meet a Jaccard threshold.

    Clusters are always complete. ``every_link`` also finds the edges within an already connected
    cluster, whose number can be quadratic in the cluster size.

    A text with fewer than ``words`` words is a single shingle. A null or wordless text has no
    shingles and forms a singleton cluster. Long texts are not truncated, and the ``similarity``
    threshold is inclusive. Duplicate rows are treated like any other duplicates. A null ``doc_id``
    sorts last, so a cluster has a null ``component_id`` only if all its ids are null. Other columns
    are ignored, and empty input produces empty output.
    """
    if not 0 < similarity <= 1 or words < 1:
        raise ValueError(
            "the similarity must be in (0, 1] and a shingle must have words"
        )
    limit = _JaccardThreshold(
        *Fraction(similarity).limit_denominator(10**6).as_integer_ratio()
    )
    texts = docs.select("doc_id", *document_key(), text_or_empty().alias("text"))
    shingler = _Shingler(words, _estimate_frequency_levels(texts, words))

    summaries = materialize_with_metrics(
        _summarize_shingle_sets(texts, shingler, limit)
    )
    digest_nodes = (
        summaries.rows.filter(F.col("size") > 0).groupBy("digest").agg(F.min("number"))
    )
    members = join_dimension(
        summaries.rows.drop("prefix"),
        digest_nodes.toDF("digest", "node"),
        "digest",
        "left",
    )
    members = materialize_with_metrics(
        members.withColumn("node", F.coalesce("node", "number")).drop("digest")
    )
    distinct_nodes = members.rows.filter(F.col("node") == F.col("number")).select(
        "node", *DOCUMENT_KEY_COLUMNS
    )

    prefixes = summaries.rows.withColumnRenamed("number", "node").join(
        distinct_nodes, "node", "semi"
    )
    chosen_prefixes = materialize_with_metrics(_choose_prefixes(prefixes, limit))
    summaries.discard()
    shingle_sets = materialize_with_metrics(
        _recompute_shingle_sets(
            texts, chosen_prefixes.rows.join(distinct_nodes, "node"), shingler
        )
    )
    index_entries = chosen_prefixes.rows.select("node", "size", F.inline("entries"))
    components, links = _cluster_similar_sets(
        index_entries, shingle_sets.rows, limit, every_link
    )

    clustered_members = with_component_root(
        members.rows.withColumnRenamed("size", "n_shingles"), components.rows
    )
    result = NearDuplicates(materialize(clustered_members), links, every_link)
    for intermediate in (members, chosen_prefixes, shingle_sets, components):
        intermediate.discard()
    return result


@dataclass(frozen=True)
class _JaccardThreshold:
    """The threshold ``part / whole`` and its derived prefix lengths, for Columns or Python ints."""

    part: int
    whole: int

    def slack(self, size):
        """Return the maximum number of a set's shingles that can be absent from a similar set."""
        return _floor_divide(size * (self.whole - self.part), self.whole)

    def most_matches(self, size):
        """Return the largest m that a set is indexed for, which is non-decreasing in ``size``."""
        slack_numerator = min(self.whole - self.part, self.part)
        return 1 + _floor_divide(
            size * slack_numerator, self.whole * SLACK_PER_EXTRA_MATCH
        )

    def indexed(self, size):
        """Return the maximum prefix length for a set."""
        return self.slack(size) + self.most_matches(size)

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with the given sizes and overlap meet the threshold."""
        return overlap * (self.whole + self.part) >= (size + other_size) * self.part


def _floor_divide(dividend, divisor: int):
    if isinstance(dividend, Column):
        return F.call_function("div", dividend, F.lit(divisor))
    return dividend // divisor


def _hash_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles, including duplicates, and each text's offset into them."""
    vocabulary, codes, offsets = split_lowercase_words(texts)
    lengths = np.diff(offsets)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
    )[codes]
    words_remaining = np.repeat(offsets[1:], lengths) - np.arange(len(codes))
    hashes = np.zeros(len(codes), np.uint64)
    for shift in range(words):
        shifted_hashes = word_hashes[shift:]
        hashes[: len(shifted_hashes)] += shifted_hashes * (
            words_remaining[: len(shifted_hashes)] > shift
        )
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    is_shingle_start = words_remaining >= words
    is_shingle_start[offsets[:-1][lengths > 0]] = True
    shingle_hashes = (hashes[is_shingle_start] >> np.uint64(64 - HASH_BITS)).view(
        np.int64
    )
    return shingle_hashes, lengths_to_offsets(is_shingle_start)[offsets]


def _to_sorted_sets(values: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    is_first = np.diff(values, prepend=-1) != 0
    is_first[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.split(values[is_first], lengths_to_offsets(is_first)[offsets[1:-1]])


def _to_list_array(shingle_sets: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(shingles) for shingles in shingle_sets]),
        np.concatenate(shingle_sets),
    )


def _estimate_frequency_levels(texts: DataFrame, words: int) -> Broadcast:
    """Broadcast, per hash bucket, roughly log2 of how often a shingle repeats within batches."""

    def count_repeated_shingles(batches):
        for batch in pieces(batches):
            shingle_sets = _to_sorted_sets(*_hash_shingles(batch.column(0), words))
            sorted_shingles = np.sort(np.concatenate(shingle_sets))
            repeats = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
            yield pa.record_batch(
                [*np.unique(repeats, return_counts=True)], ["shingle", "count"]
            )

    partial_counts = texts.select("text").mapInArrow(
        count_repeated_shingles, "shingle long, count long"
    )
    counts = materialize_with_metrics(
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count"))
    )
    frequent_shingles = get_most_frequent(counts.rows, MAX_FREQUENT_SHINGLES)
    counts.discard()
    level_table = np.zeros(FREQUENCY_TABLE_SIZE, np.uint8)
    levels = np.minimum(
        1 + np.log2(frequent_shingles["count"].to_numpy()), 2 ** (63 - HASH_BITS) - 1
    )
    np.maximum.at(
        level_table,
        frequent_shingles["shingle"].to_numpy() % FREQUENCY_TABLE_SIZE,
        levels.astype(np.uint8),
    )
    return texts.sparkSession.sparkContext.broadcast(level_table)


@dataclass(frozen=True)
class _Shingler:
    words: int
    levels: Broadcast

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set, sorted by frequency level (high bits), then by hash."""
        hashes, offsets = _hash_shingles(texts, self.words)
        levels = self.levels.value[hashes & (FREQUENCY_TABLE_SIZE - 1)].astype(np.int64)
        return _to_sorted_sets(levels << HASH_BITS | hashes, offsets)


def _summarize_shingle_sets(
    texts: DataFrame, shingler: _Shingler, limit: _JaccardThreshold
) -> DataFrame:
    """Compute each row's unique ``number`` and its shingle set's size, digest and longest prefix."""

    def summarize_batch(batch):
        shingle_sets = shingler.sets(batch)
        prefixes = _to_list_array(
            [shingles[: limit.indexed(len(shingles))] for shingles in shingle_sets]
        )
        return [
            [len(shingles) for shingles in shingle_sets],
            [*map(xxhash.xxh3_128_digest, shingle_sets)],
            prefixes,
        ]

    output_schema = "size long, digest binary, prefix array<long>"
    summaries = derive_columns(
        texts, F.col("text"), lambda: summarize_batch, output_schema, drop=("text",)
    )
    return summaries.withColumn("number", F.monotonically_increasing_id())


def _choose_prefixes(prefixes: DataFrame, limit: _JaccardThreshold) -> DataFrame:
    """Return the lowest-cost ``matches`` and the index ``entries`` for each set with candidates."""
    postings = prefixes.select(
        "node", "size", F.posexplode("prefix").alias("place", "shingle")
    )
    shingle_counts = postings.groupBy("shingle").agg((F.count("*") - 1).alias("others"))
    shared_postings = join_dimension(
        postings, shingle_counts.filter(F.col("others") > 0), "shingle"
    )
    longest_first = F.sort_array(
        F.collect_list(F.struct("others", "place", "shingle")), asc=False
    )
    postings_by_node = shared_postings.groupBy("node", "size").agg(
        longest_first.alias("shared")
    )
    size = F.col("size")
    slack = limit.slack(F.col("size"))

    def evaluate_prefix(matches: Column) -> Column:
        def estimate_cost(list_lengths: Column) -> Column:
            # A document's posting lists tend to be nested, so the length of the m-th longest
            # approximates the number of documents in m of them. With fewer than m lists there can
            # be no candidates.
            num_candidates = F.get(list_lengths, (matches - 1).cast("int"))
            scan_cost = F.aggregate(
                list_lengths, F.lit(0).cast("long"), lambda acc, n: acc + n
            )
            cost = F.coalesce(scan_cost + num_candidates * size, F.lit(0))
            return F.struct(cost.alias("cost"), matches.alias("matches"))

        prefix_entries = F.filter(
            "shared", lambda entry: entry["place"] < slack + matches
        )
        return let(prefix_entries["others"], estimate_cost)

    # Cap m so that even the smallest possible similar set has a long enough indexed prefix.
    max_extra_matches = limit.most_matches(size - slack) - 1
    match_options = F.array_distinct(
        F.array(*[1 + F.ceil(max_extra_matches * n / 8) for n in (0, 1, 2, 4, 8)])
    )
    best_prefixes = postings_by_node.select(
        "*", F.inline(F.array(F.array_min(F.transform(match_options, evaluate_prefix))))
    )
    index_entries = F.filter("shared", lambda entry: entry["place"] <= slack).alias(
        "entries"
    )
    return best_prefixes.filter(F.col("cost") > 0).select(
        "node", "size", "matches", index_entries
    )


def _recompute_shingle_sets(
    texts: DataFrame, candidate_docs: DataFrame, shingler: _Shingler
) -> DataFrame:
    """Recompute the candidates' shingle sets; storing all sets would use more space than the texts."""
    candidate_texts = (
        texts.dropDuplicates(DOCUMENT_KEY_COLUMNS)
        .join(candidate_docs, DOCUMENT_KEY_COLUMNS)
        .select("node", "matches", "text")
    )

    def shingle_batch(batch):
        return [_to_list_array(shingler.sets(batch))]

    return derive_columns(
        candidate_texts,
        F.col("text"),
        lambda: shingle_batch,
        "set array<long>",
        drop=("text",),
    )


def _cluster_similar_sets(
    index_entries: DataFrame,
    shingle_sets: DataFrame,
    limit: _JaccardThreshold,
    every_link: bool,
) -> tuple[MaterializedResult, DataFrame]:
    """Return the similarity graph's connected components and the edges verified to find them."""
    singleton_columns = {
        "root": F.col("node"),
        "length": F.col("others") + 1,
        "outside": F.lit(True),
    }
    postings = index_entries.withColumns(singleton_columns)
    intermediates = []
    checked_pairs = []
    verified_pairs = []
    unresolved_pairs = float("inf")
    is_final_round = every_link
    while True:
        probes = (
            postings.filter("outside") if is_final_round else _select_leaders(postings)
        )
        candidates = _generate_candidate_pairs(probes, postings, limit)
        if checked_pairs:
            candidates = candidates.join(
                read_materialized(checked_pairs), ["node", "other"], "anti"
            )
        checked_pairs.append(materialize_with_metrics(candidates))
        candidate_nodes = materialize_with_metrics(
            checked_pairs[-1]
            .rows.selectExpr("stack(2, node, other) AS node")
            .distinct()
        )
        verified_pairs.append(
            materialize_with_metrics(
                _verify_pairs(
                    checked_pairs[-1].rows,
                    prefilter_by_broadcast(shingle_sets, candidate_nodes),
                    limit,
                )
            )
        )
        candidate_nodes.discard()
        links = read_materialized(verified_pairs)
        if len(verified_pairs) == 1 or verified_pairs[-1].count:
            components = connected_components(links.select("node", "other"))
            intermediates.append(components)
        if is_final_round:
            break
        non_leader_postings = join_dimension(
            postings, probes.select("shingle", "node"), ["shingle", "node"], "left_anti"
        )
        pair_count = F.sum(F.when(F.col("outside"), F.col("length").cast("double")))
        intermediates.append(
            unresolved := materialize_with_metrics(
                _filter_unresolved_postings(non_leader_postings, components.rows),
                pairs=pair_count,
            )
        )
        if not unresolved.count:
            break
        postings = unresolved.rows
        prev_unresolved_pairs = unresolved_pairs
        unresolved_pairs = unresolved.metrics["pairs"]
        is_final_round = (
            unresolved_pairs <= PAIRS_PER_ENTRY * unresolved.count
            or unresolved_pairs > prev_unresolved_pairs / 2
        )
    for intermediate in intermediates + checked_pairs:
        if intermediate is not components:
            intermediate.discard()
    return components, links


def _select_leaders(postings: DataFrame) -> DataFrame:
    """Select each shingle's leader: the set with the fewest rarer shingles, likely the original."""
    entry = F.struct("place", "node", "size", "root", "length")
    leaders = (
        postings.filter("outside").groupBy("shingle").agg(F.min(entry).alias("entry"))
    )
    return leaders.select("shingle", "entry.*")


def _filter_unresolved_postings(
    postings: DataFrame, components: DataFrame
) -> DataFrame:
    """Keep posting lists that span multiple clusters.

    ``outside`` flags the postings that are not in their list's largest cluster.
    """
    postings_with_root = with_component_root(
        postings.select("shingle", "node", "size", "place"), components
    )
    unresolved_lists = (
        postings_with_root.groupBy("shingle", "root")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("length"),
            F.max(F.struct("count", "root")).alias("main"),
        )
        .filter(F.col("main.count") < F.col("length"))
    )
    is_outside_largest = F.col("root") != F.col("main.root")
    return (
        join_dimension(postings_with_root, unresolved_lists, "shingle")
        .withColumn("outside", is_outside_largest)
        .drop("main")
    )


def _generate_candidate_pairs(
    probes: DataFrame, postings: DataFrame, limit: _JaccardThreshold
) -> DataFrame:
    """Return cross-cluster pairs that share a posting list and pass the positional filter."""
    num_blocks = F.ceil(F.col("length") / BLOCK_SIZE)
    probe = F.struct("node", "size", "place", "root").alias("probe")
    replicated_probes = probes.select(
        "shingle", probe, F.explode(F.sequence(F.lit(1), num_blocks)).alias("block")
    )
    salted_postings = postings.withColumn(
        "block", F.pmod(F.xxhash64("node"), num_blocks) + 1
    )
    # Shingles before the first common one cannot contribute to the overlap.
    max_overlap = F.least(
        F.col("size") - F.col("place"), F.col("probe.size") - F.col("probe.place")
    )
    can_meet_threshold = limit.reached(max_overlap, F.col("size"), F.col("probe.size"))
    pairs = salted_postings.join(replicated_probes, ["shingle", "block"])
    pairs = pairs.filter(can_meet_threshold & (F.col("root") != F.col("probe.root")))
    node_columns = ["node", "probe.node"]
    return pairs.select(
        F.least(*node_columns).alias("node"), F.greatest(*node_columns).alias("other")
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, limit: _JaccardThreshold
) -> DataFrame:
    """Filter pairs by prefix overlap, then by the exact Jaccard similarity of their full sets."""

    def join_both_sides(df: DataFrame, value: Column) -> DataFrame:
        node_values = shingle_sets.select("node", value)
        df = join_dimension(
            df.select("node", "other"), node_values.toDF("node", "a"), "node"
        )
        return join_dimension(df, node_values.toDF("other", "b"), "other")

    def slice_prefix(side: str) -> Column:
        length = limit.slack(F.col(f"{side}.size")) + required_matches
        return F.slice(f"{side}.prefix", 1, length.cast("int"))

    size = F.size("set").cast("long")
    longest_prefix = F.slice("set", 1, limit.indexed(size).cast("int")).alias("prefix")
    required_matches = F.greatest("a.matches", "b.matches")
    candidates = join_both_sides(
        pairs, F.struct(size.alias("size"), "matches", longest_prefix)
    ).filter(
        F.size(F.array_intersect(slice_prefix("a"), slice_prefix("b")))
        >= required_matches
    )
    sizes = [
        F.size(shingles).cast("long")
        for shingles in (F.array_intersect("a", "b"), "a", "b")
    ]
    # The generator blocks predicate pushdown, so the filter below does not repeat the intersection.
    pair_overlaps = join_both_sides(candidates, F.col("set")).select(
        "node",
        "other",
        F.inline(F.array(F.struct(*sizes))).alias("overlap", "size_a", "size_b"),
    )
    overlap = F.col("overlap")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    return pair_overlaps.filter(limit.reached(overlap, size_a, size_b)).select(
        "node", "other", (overlap / (size_a + size_b - overlap)).alias("similarity")
    )
