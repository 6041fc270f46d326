"""Score documents with a log-bilinear language model trained on the corpus itself.

Texts are tokenized into lowercase words plus one end token. The most frequent tokens get dedicated
symbols, and all others are hashed into shared symbols by suffix. The network predicts symbols, and
a token's probability within its symbol comes from exact counts over the full vocabulary:

    P(token | context) = P(symbol | context) * (count + 0.5) / (sum of count + 0.5 over the symbol)

Each shared symbol also includes one unknown token, so probabilities sum to one. Counts stay
distributed: only a bounded number of frequent tokens is broadcast, and the rest are joined.
Training uses every training token. In each round, shards are trained in parallel and their
parameters are averaged.
"""

import zlib
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import (
    TokenizedTexts,
    derive_columns,
    split_lowercase_words,
    lengths_to_offsets,
    pieces,
)
from ledgerloom.llm.documents import text_or_empty
from ledgerloom.llm.frequent import get_most_frequent
from ledgerloom.llm.log_bilinear import LogBilinear
from ledgerloom.operators.joins import join_dimension
from ledgerloom.sources.scratch import materialize, materialize_with_metrics

END_TOKEN = b""
SMOOTHING = 0.5

# Parameters are averaged in fixed point so that the sum does not depend on task order.
FIXED_POINT_SCALE = 2.0**32


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters. None depend on the cluster, so seeded runs reproduce."""

    context: int = 2
    width: int = 16
    own_symbols: int = 768
    shared_symbols: int = 256
    noise: int = 16
    batch: int = 2048
    learning_rate: float = 0.1
    epochs: int = 1
    rounds_per_epoch: int = 4
    shard_tokens: int = 1_000_000
    broadcast_tokens: int = 250_000
    seed: int = 0


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score every input row.

    ``score`` is the model's log10 probability of the full text, and ``base_score`` is the same for
    a smoothed unigram baseline. ``n_known`` counts how many of the document's ``n_tokens`` were seen
    in training, and ``train_tokens`` is the total number of training tokens.

    Null text is treated as empty and has only the end token. A null ``held_out`` is treated as
    false. Duplicate rows are each counted and scored, and ``doc_id`` may be null. With no training
    documents, every token is unknown. Other columns are ignored, and empty input yields empty
    output. Long texts are not truncated for training or scoring.
    """
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts_df = docs.select("doc_id", held_out, text_or_empty().alias("text"))
    return LanguageModel(texts_df.filter(~F.col("held_out")), settings).score(
        texts_df, "held_out"
    )


class LanguageModel:
    """Token counts and a log-bilinear network, both fitted on all of the given documents."""

    def __init__(self, docs: DataFrame, settings: ModelSettings = ModelSettings()):
        counts = materialize_with_metrics(_count_tokens(docs), tokens=F.sum("count"))
        self.counts = counts.rows
        self.distinct_tokens = counts.count
        self.tokens = counts.metrics["tokens"] or 0
        top_tokens = get_most_frequent(self.counts, settings.broadcast_tokens)
        self._head = top_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        self._symbols = _SymbolTable(
            self._head["token"][: settings.own_symbols].to_pylist(), settings
        )
        self._masses = _smoothed_symbol_counts(self.counts, self._symbols)
        self._shape = (
            self._masses / self._masses.sum(),
            settings.context,
            settings.width,
        )
        self.state = _train(docs, self._symbols, self._shape, self.tokens, settings)

    def score(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Score any documents as in ``score_documents``, preserving ``passthrough_cols``."""
        row_id = F.monotonically_increasing_id().alias("number")
        input_df = docs.select(
            F.struct("doc_id", *passthrough_cols).alias("row"), "text"
        )
        scored_df = materialize(self._score_without_rare(input_df).select("*", row_id))
        rare_df = scored_df.select("number", F.explode("rare").alias("token"))
        rare_df = join_dimension(rare_df, self.counts, "token")
        # Rare tokens were scored as unknown, so correct the score for those seen in training.
        corrections_df = rare_df.groupBy("number").agg(
            F.count("*").alias("found"),
            F.sum(F.log10(1 + F.col("count") / SMOOTHING).cast("decimal(24,14)")).alias(
                "gain"
            ),
        )
        log_weights = F.col("log_weights") + F.coalesce(
            F.col("gain").cast("double"), F.lit(0.0)
        )
        total_weight = self.tokens + SMOOTHING * (self.distinct_tokens + 1)
        return (
            scored_df.drop("rare")
            .join(corrections_df, "number", "left")
            .select(
                "row.*",
                "n_tokens",
                (F.col("n_head") + F.coalesce("found", F.lit(0))).alias("n_known"),
                F.lit(self.tokens).cast("long").alias("train_tokens"),
                (log_weights - F.col("n_tokens") * F.log10(F.lit(total_weight))).alias(
                    "base_score"
                ),
                (log_weights + F.col("log_symbols")).alias("score"),
            )
        )

    def _score_without_rare(self, df: DataFrame) -> DataFrame:
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            (self._head, self.state)
        )
        symbol_table = self._symbols
        model_args = self._shape
        log_masses = np.log10(self._masses)

        def create_scorer():
            top_tokens, state = broadcast_model.value
            network = LogBilinear(*model_args, state)
            log_weights = np.log10(
                np.append(top_tokens["count"].to_numpy(), 0) + SMOOTHING
            )

            def score_batch(texts):
                vocab, codes, offsets = _tokens(texts)
                top_idx = (
                    pc.index_in(vocab, top_tokens["token"])
                    .fill_null(-1)
                    .to_numpy()[codes]
                )
                symbols = symbol_table.of(vocab)[codes]
                symbol_scores = (
                    network.log_probabilities(symbols) / np.log(10)
                    - log_masses[symbols]
                )
                rare_tokens = vocab.take(codes[top_idx < 0])
                rare_offsets = lengths_to_offsets(top_idx < 0)[offsets]
                return [
                    np.diff(offsets),
                    np.diff(offsets - rare_offsets),
                    np.add.reduceat(log_weights[top_idx], offsets[:-1]),
                    np.add.reduceat(symbol_scores, offsets[:-1]),
                    pa.ListArray.from_arrays(rare_offsets, rare_tokens),
                ]

            return score_batch

        totals_schema = (
            "n_tokens long, n_head long, log_weights double, log_symbols double"
        )
        output_schema = f"{totals_schema}, rare array<binary>"
        return derive_columns(
            df, text_or_empty(), create_scorer, output_schema, drop=("text",)
        )


class _SymbolTable:
    """Map tokens to symbol ids. The end token is symbol 0."""

    def __init__(self, top_tokens: list[bytes], settings: ModelSettings):
        self.own = pa.array(list(dict.fromkeys([END_TOKEN, *top_tokens])), pa.binary())
        self.shared = settings.shared_symbols
        self.count = len(self.own) + self.shared

    def of(self, tokens: pa.Array) -> np.ndarray:
        suffixes = pc.binary_slice(pc.binary_reverse(tokens), 0, 2).dictionary_encode()
        hashes = np.array(
            [zlib.crc32(suffix) for suffix in suffixes.dictionary.to_pylist()]
        )
        shared_ids = (len(self.own) + hashes % self.shared)[suffixes.indices.to_numpy()]
        dedicated_ids = pc.index_in(tokens, self.own).fill_null(-1).to_numpy()
        return np.where(dedicated_ids >= 0, dedicated_ids, shared_ids).astype(
            np.min_scalar_type(self.count)
        )


def _tokens(texts: pa.Array) -> TokenizedTexts:
    vocab, codes, offsets = split_lowercase_words(texts)
    return TokenizedTexts(
        pa.concat_arrays([vocab, pa.array([END_TOKEN])]),
        np.insert(codes, offsets[1:], len(vocab)),
        offsets + np.arange(len(offsets)),
    )


def _count_tokens(docs: DataFrame) -> DataFrame:
    def count_partition(batches):
        for chunk in pieces(batches):
            vocab, codes, _ = _tokens(chunk.column(0))
            yield pa.record_batch({"token": vocab, "count": np.bincount(codes)})

    partial_counts_df = docs.select(text_or_empty()).mapInArrow(
        count_partition, "token binary, count long"
    )
    return partial_counts_df.groupBy("token").agg(F.sum("count").alias("count"))


def _smoothed_symbol_counts(
    counts_df: DataFrame, symbol_table: _SymbolTable
) -> np.ndarray:
    """Return the sum of smoothed token counts for each symbol."""

    def sum_partition(batches):
        totals = np.zeros(symbol_table.count)
        for batch in batches:
            np.add.at(
                totals,
                symbol_table.of(batch["token"]),
                batch["count"].to_numpy() + SMOOTHING,
            )
        yield _vector_to_batch(totals)

    totals = _sum_vector_entries(
        counts_df.mapInArrow(sum_partition, "index long, value double"),
        symbol_table.count,
    )
    totals[len(symbol_table.own) :] += SMOOTHING
    return np.maximum(totals, SMOOTHING)


def _vector_to_batch(vector: np.ndarray) -> pa.RecordBatch:
    index = np.flatnonzero(vector)
    return pa.record_batch({"index": index, "value": vector[index]})


def _sum_vector_entries(entries_df: DataFrame, size: int) -> np.ndarray:
    sums = entries_df.groupBy("index").sum("value").toArrow()
    vector = np.zeros(size)
    vector[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    return vector


def _train(
    docs: DataFrame,
    symbol_table: _SymbolTable,
    model_args: tuple,
    num_tokens: int,
    settings: ModelSettings,
) -> np.ndarray:
    def encode(texts):
        vocab, codes, offsets = _tokens(texts)
        return [
            [
                text.tobytes()
                for text in np.split(symbol_table.of(vocab)[codes], offsets[1:-1])
            ]
        ]

    num_shards = num_tokens // settings.shard_tokens + 1
    num_rounds = min(settings.rounds_per_epoch, num_shards)
    doc_hash = F.xxhash64(F.lit(settings.seed).cast("long"), "doc_id", text_or_empty())
    sharded_df = docs.select(
        F.pmod(doc_hash, F.lit(num_shards)).alias("shard"),
        doc_hash.alias("draw"),
        "text",
    )
    encoded = materialize_with_metrics(
        derive_columns(sharded_df, text_or_empty(), lambda: encode, "text binary")
    )
    state = LogBilinear.first_state(
        symbol_table.count, settings.context, settings.width, settings.seed
    )
    for step in range(settings.epochs * num_rounds):
        round_df = encoded.rows.filter(F.col("shard") % num_rounds == step % num_rounds)
        state = _train_round(round_df, model_args, state, step, settings)
    encoded.discard()
    return state


def _train_round(
    encoded_df: DataFrame,
    model_args: tuple,
    state: np.ndarray,
    step: int,
    settings: ModelSettings,
) -> np.ndarray:
    """Train each shard starting from ``state`` and return the token-weighted average state."""
    symbol_type = np.min_scalar_type(len(model_args[0]))

    def iter_chunks(rows):
        """Yield a shard's texts in bounded chunks, even if duplicate rows make the shard large."""
        buffer = bytearray()
        for _, text in rows:
            buffer += text
            if len(buffer) >= 2 * settings.shard_tokens * symbol_type.itemsize:
                yield np.frombuffer(buffer, symbol_type)
                buffer = bytearray()
        yield np.frombuffer(buffer, symbol_type)

    def train_partition(batches):
        rows = (
            row
            for b in batches
            for row in zip(b["shard"].to_pylist(), b["text"].to_pylist())
        )
        total = np.zeros(len(state) + 1)
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            network = LogBilinear(*model_args, state)
            weight = 0.0
            rng = np.random.default_rng([settings.seed, step, shard])
            for chunk in iter_chunks(shard_rows):
                network.learn(
                    chunk, rng, settings.batch, settings.noise, settings.learning_rate
                )
                weight += len(chunk) / settings.shard_tokens
            total += np.rint(
                np.append(network.state - state, 1) * weight * FIXED_POINT_SCALE
            )
        yield _vector_to_batch(total)

    sorted_df = encoded_df.repartition("shard").sortWithinPartitions("shard", "draw")
    total = _sum_vector_entries(
        sorted_df.mapInArrow(train_partition, "index long, value double"),
        len(state) + 1,
    )
    return state + total[:-1] / total[-1] if total[-1] else state
