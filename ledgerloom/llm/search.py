"""Exact top-k search by inner product, over a forest of M-trees.

Vectors are assigned to the *cell* of their nearest pivot, cells are split into shards of bounded
size, and each shard is indexed as an M-tree whose pages are stored as table rows. The cell pivots
and covering radii form the top level of the forest, and are the only part that is broadcast. A
query first searches its home shard, one shard of the cell whose pivot scores highest. It then
searches only the shards whose cell's upper bound reaches its k-th score from the first pass.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm import mtree
from ledgerloom.llm.batches import lengths_to_offsets
from ledgerloom.operators.joins import join_dimension, union_by_name
from ledgerloom.sources.scratch import (
    MaterializedResult,
    materialize,
    materialize_with_metrics,
)

PAGE_SCHEMA = (
    "shard long, page long, leaf boolean, sphere double, keys array<long>, points array<long>,"
    " covering_radii array<double>, parent_distances array<double>"
)

# Pivots are selected from a sample of SAMPLE_PER_CELL vectors per cell. Every vector is indexed
# regardless of the pivots, which only affect how much can be pruned.
MAX_CELLS = 2_048
SAMPLE_PER_CELL = 16

# Maximum number of bounds (vectors times cells or shards) computed per batch.
BOUNDS_PER_BATCH = 1 << 20

_RESULT_COLUMNS = ["query", "query_id", "vec_id", "score"]


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to floor(scale * x); return null if any is null or not finite.

    Raises an error if a quantized component of a finite vector overflows 64 bits.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = F.raise_error(
            F.lit("a quantised component does not fit 64 bits")
        )
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            overflow_error
        )

    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite, F.transform(vector, quantize_component))


class Cells(NamedTuple):
    """The pivot, covering radius, maximum vector norm and shard count of each cell."""

    pivots: np.ndarray
    radii: np.ndarray
    norms: np.ndarray
    shards: np.ndarray

    def products(self, queries: np.ndarray) -> np.ndarray:
        """Return the inner product of each query with each pivot, or -inf for empty cells."""
        products = queries[:, : self.pivots.shape[1]] @ self.pivots.T
        return np.where(self.shards > 0, products, -np.inf)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score per query and cell, allowing for rounding error."""
        query_norms = np.linalg.norm(queries, axis=1, keepdims=True)
        bounds = np.minimum(
            self.products(queries) + query_norms * self.radii, query_norms * self.norms
        )
        return bounds + mtree.MARGIN * query_norms * (self.norms + self.radii)


class Matches(NamedTuple):
    """The result ``rows`` of a search and the fraction of (query, shard) pairs it visited."""

    rows: DataFrame
    visited_share: float


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree index. Vectors and queries are rows of ``vec_id`` and an integer ``vector``.

    Rows with a null id or vector are dropped, and other columns are ignored. Shorter vectors are
    treated as zero-padded.
    """

    pages: DataFrame
    cells: Cells

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_vectors: int = 16_384, page_size: int = 256
    ) -> "VectorIndex":
        """Index every row, spreading duplicate rows and equal vectors over their cell's shards."""
        if page_size < 2:
            raise ValueError("a page must hold at least two entries")

        def build_tree(shard: pa.Table) -> pa.Table:
            pages = mtree.build(
                shard["vec_id"].to_numpy(),
                _to_padded_matrix(shard["vector"]),
                page_size,
            )
            records = [
                page._replace(points=page.points.ravel())._asdict() for page in pages
            ]
            shard_id = shard["shard"][0].as_py()
            return pa.Table.from_pylist(
                [{"shard": shard_id, "page": n} | p for n, p in enumerate(records)]
            )

        valid_vectors = materialize_with_metrics(
            _select_valid_vectors(vectors).withColumn(
                "number", F.monotonically_increasing_id()
            )
        )
        assigned, cells = _partition_into_cells(valid_vectors, shard_vectors)
        first_shard, shard_count = (
            _lookup_by_cell(values)
            for values in (lengths_to_offsets(cells.shards), cells.shards)
        )
        sharded_df = assigned.rows.withColumn(
            "shard", first_shard + F.pmod(F.xxhash64("number"), shard_count)
        )
        pages = materialize(
            sharded_df.groupBy("shard").applyInArrow(build_tree, PAGE_SCHEMA)
        )
        valid_vectors.discard()
        assigned.discard()
        return cls(pages, cells)

    def top_k(self, queries: DataFrame, k: int, block_queries: int = 2048) -> DataFrame:
        """Return up to ``k`` highest inner products per query as query_id, rank, vec_id, score.

        Ties are broken by the smaller id, and vectors with the query's own id are excluded. Queries
        are deduplicated, while each duplicate vector gets its own rank. The result is empty if
        there are no queries or no vectors. Raises an error if a returned score overflows 64 bits.
        """
        return self.search(queries, k, block_queries).rows

    def search(self, queries: DataFrame, k: int, block_queries: int = 2048) -> Matches:
        """Return the ``top_k`` results along with the fraction of the index that was visited."""
        broadcast_cells = queries.sparkSession.sparkContext.broadcast(tuple(self.cells))
        distinct_df = _select_valid_vectors(queries).distinct()
        numbered_queries = materialize_with_metrics(
            distinct_df.withColumn("query", F.monotonically_increasing_id())
        )

        def route_to_shards(df: DataFrame, at_home: bool) -> MaterializedResult:
            schema = (
                "query long, vec_id long, vector array<long>, floor long, shard long"
            )
            input_df = df.select("query", "vec_id", "vector", "floor")
            return materialize_with_metrics(
                input_df.mapInArrow(
                    partial(_route_queries, broadcast_cells, at_home), schema
                )
            )

        home_visits = route_to_shards(
            numbered_queries.rows.withColumn("floor", F.lit(mtree.OUT_OF_RANGE[0])),
            at_home=True,
        )
        home_top_k_df = materialize(
            _select_top_k(self._searched(home_visits.rows, k, block_queries), k)
        )
        kth_score_df = home_top_k_df.filter(F.col("rank") == k).select("query", "score")
        min_score = F.coalesce("score", F.lit(mtree.OUT_OF_RANGE[0]))
        other_visits = route_to_shards(
            numbered_queries.rows.join(kth_score_df, "query", "left").withColumn(
                "floor", min_score
            ),
            False,
        )
        top_k_df = _select_top_k(
            union_by_name(
                [
                    home_top_k_df.drop("rank"),
                    self._searched(other_visits.rows, k, block_queries),
                ]
            ),
            k,
        )

        overflow_error = F.raise_error(
            F.format_string("query %d: a score exceeds 64 bits", "query_id")
        )
        score = F.when(
            F.col("score").isin(*mtree.OUT_OF_RANGE), overflow_error
        ).otherwise(F.col("score"))
        visited_share = (home_visits.count + other_visits.count) / max(
            1, numbered_queries.count * int(self.cells.shards.sum())
        )
        return Matches(
            top_k_df.select("query_id", "rank", "vec_id", score.alias("score")),
            visited_share,
        )

    def _searched(self, visits_df: DataFrame, k: int, block_queries: int) -> DataFrame:
        """Return the top matches for each (query, shard) pair.

        A shard is read once per block of queries routed to it, and skipped if there are none.
        """

        def search_shard(tree: pa.Table, query_block: pa.Table) -> pa.Table:
            if not (len(tree) and len(query_block)):
                return pa.table(
                    [np.zeros(0, np.int64)] * len(_RESULT_COLUMNS), _RESULT_COLUMNS
                )
            pages = _pages(tree)
            query_ids = query_block["vec_id"].to_numpy()
            min_scores = query_block["floor"].to_numpy()
            points = _to_padded_matrix(query_block["vector"], pages[0].points.shape[1])
            query_indices, *match_columns = mtree.BestFirstSearch(
                pages, query_ids, points, k, min_scores
            ).results()
            return pa.table(
                [
                    query_block["query"].take(query_indices),
                    query_ids[query_indices],
                    *match_columns,
                ],
                _RESULT_COLUMNS,
            )

        block_counts = visits_df.groupBy("shard").agg(
            F.ceil(F.count("*") / block_queries).alias("blocks")
        )
        queries = join_dimension(visits_df, block_counts, "shard").selectExpr(
            "*", "pmod(hash(query), blocks) block"
        )
        trees = self.pages.join(block_counts, "shard")
        trees = trees.selectExpr("*", "explode(sequence(0L, blocks - 1)) AS block")
        # Search is expensive for its input size, so fix the partition count to prevent coalescing.
        num_partitions = int(
            visits_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        trees, queries = (
            df.drop("blocks")
            .repartition(num_partitions, "shard", "block")
            .groupBy("shard", "block")
            for df in (trees, queries)
        )
        return trees.cogroup(queries).applyInArrow(
            search_shard, ", ".join(f"{n} long" for n in _RESULT_COLUMNS)
        )


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return candidates_df.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _partition_into_cells(
    vectors: MaterializedResult, shard_vectors: int
) -> tuple[MaterializedResult, Cells]:
    """Assign each vector to a ``cell``, targeting two cells per full shard."""
    num_cells = min(2 * vectors.count // shard_vectors + 1, MAX_CELLS)
    sample_size = SAMPLE_PER_CELL * num_cells
    sampled_df = vectors.rows.sample(
        min(1.0, 2 * sample_size / (vectors.count + 1)), seed=0
    )
    sample = sampled_df.orderBy(F.xxhash64("number")).limit(sample_size).toArrow()
    pivots = (
        _select_farthest_pivots(_to_float_matrix(sample["vector"], 0), num_cells)
        if len(sample)
        else np.zeros((1, 0))
    )
    broadcast_pivots = vectors.rows.sparkSession.sparkContext.broadcast(pivots)
    schema = "vec_id long, vector array<long>, number long, cell long, radius double, norm double"
    assigned = materialize_with_metrics(
        vectors.rows.mapInArrow(partial(_assign_cells, broadcast_pivots), schema)
    )

    cell_stats = np.zeros((3, len(pivots)))
    aggregates = F.max("radius"), F.max("norm"), F.ceil(F.count("*") / shard_vectors)
    for cell, *values in assigned.rows.groupBy("cell").agg(*aggregates).collect():
        cell_stats[:, cell] = values
    return assigned, Cells(
        pivots, cell_stats[0], cell_stats[1], cell_stats[2].astype(np.int64)
    )


def _select_farthest_pivots(points: np.ndarray, num_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal, which keeps covering radii small."""
    pivot_indices = [0]
    distances = np.square(points - points[0]).sum(axis=1)
    while len(pivot_indices) < num_pivots and distances.any():
        pivot_indices.append(distances.argmax())
        distances = np.minimum(
            distances, np.square(points - points[pivot_indices[-1]]).sum(axis=1)
        )
    return points[pivot_indices]


def _slice_batches(batches, width: int):
    max_rows = max(1, BOUNDS_PER_BATCH // max(width, 1))
    return (
        batch.slice(offset, max_rows)
        for batch in batches
        for offset in range(0, len(batch), max_rows)
    )


def _assign_cells(shared: Broadcast, batches):
    pivots = shared.value
    for batch in _slice_batches(batches, len(pivots)):
        points = _to_float_matrix(batch["vector"], pivots.shape[1])
        norms = np.linalg.norm(points, axis=1)
        leading_dims = points[:, : pivots.shape[1]]
        cell_ids = (2 * leading_dims @ pivots.T - np.square(pivots).sum(axis=1)).argmax(
            axis=1
        )
        leading_dims -= pivots[cell_ids]
        new_columns = {
            "cell": cell_ids,
            "radius": np.linalg.norm(points, axis=1),
            "norm": norms,
        }
        yield pa.record_batch(
            dict(zip(batch.schema.names, batch.columns)) | new_columns
        )


def _route_queries(shared: Broadcast, at_home: bool, batches):
    """Pair each query with the shards it must search.

    With ``at_home`` this is its home shard. Otherwise it is every other shard whose upper bound
    reaches the query's minimum score, ``floor``.
    """
    cells = Cells(*shared.value)
    shard_to_cell = np.repeat(np.arange(len(cells.shards)), cells.shards)
    for batch in _slice_batches(batches, len(shard_to_cell)):
        queries = _to_float_matrix(batch["vector"], cells.pivots.shape[1])
        query_indices = np.arange(len(batch))
        cell_ids = cells.products(queries).argmax(axis=1)
        shard_offsets = batch["query"].to_numpy() % np.maximum(
            cells.shards[cell_ids], 1
        )
        shard_ids = lengths_to_offsets(cells.shards)[cell_ids] + shard_offsets
        if not at_home:
            is_candidate = (
                cells.bounds(queries) >= batch["floor"].to_numpy()[:, None]
            )[:, shard_to_cell]
            is_candidate[query_indices, shard_ids] = False
            query_indices, shard_ids = np.nonzero(is_candidate)
        visits = pa.record_batch({"asking": query_indices, "shard": shard_ids})
        for chunk in _slice_batches([visits], queries.shape[1]):
            yield batch.take(chunk["asking"]).append_column("shard", chunk["shard"])


def _lookup_by_cell(values: np.ndarray) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})[INT(cell)]")


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()


def _to_padded_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as rows, zero-padded to the longest, or padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]


def _to_float_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int) -> np.ndarray:
    """Stack untruncated vectors as rows of floats, zero-padded to at least ``min_width``."""
    points = _to_padded_matrix(vectors).astype(float)
    return np.pad(points, [(0, 0), (0, max(0, min_width - points.shape[1]))])


def _pages(tree: pa.Table) -> list[mtree.Page]:
    pages = []
    for leaf, sphere, *list_fields in zip(
        *tree.sort_by("page").select(mtree.Page._fields).columns
    ):
        keys, points, *distances = (
            entries.values.to_numpy() for entries in list_fields
        )
        points = points.reshape(len(keys), len(points) // len(keys))
        pages.append(mtree.Page(leaf.as_py(), sphere.as_py(), keys, points, *distances))
    return pages
