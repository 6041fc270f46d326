"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding
of that pair's bytes. Each prefix of a byte string therefore has one valid last token: the one that
can follow the last token of the prefix before it. Storing that token per prefix allows encoding in
one left-to-right pass, and the entries stay valid when bytes are appended or later bytes edited.
"""

import base64
import math
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import decode_texts, derive_columns, lengths_to_offsets
from ledgerloom.llm.documents import text_or_empty

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16.0, the version tiktoken uses for pre-tokenization.
NEWER_LETTERS_AND_DIGITS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

# Per-task cache limit for token pairs and encoded pre-tokens; a long pre-token counts as several.
MAX_CACHE_WEIGHT = 340_000
STEM_BYTES = 7

# A pair of token ids is packed into one integer.
_ID_BITS = 31
_NO_TOKEN = -1


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a driver-local file with one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            entries = [line.split() for line in lines if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Replace ``text`` with ``token_ids``, without a shuffle or special tokens.

    ``round_trip`` also adds the output of ``decode``, without a second Python worker per task.

    Null and empty texts produce no ids. Runtime is linear in text length, regardless of pre-token
    length. Rows are encoded independently, including duplicates. Other columns pass through, null
    or not, but an existing ``token_ids`` is replaced. Empty input produces empty output.
    """
    ranks_bc = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    pattern = vocabulary.pattern

    def init_task():
        encode_batch = _make_encoder(ranks_bc.value, pattern)
        decode_batch = _make_decoder(ranks_bc.value)

        def compute(texts):
            ids = encode_batch(texts)
            return [ids, decode_batch(ids)] if round_trip else [ids]

        return compute

    outputs = "token_ids array<int>" + (", decoded binary" if round_trip else "")
    return derive_columns(docs, text_or_empty(), init_task, outputs, drop=("text",))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace ``decoded``, the bytes of ``token_ids``; null if an id is null or unknown."""
    ranks_bc = df.sparkSession.sparkContext.broadcast(vocabulary.ranks)

    def init_task():
        decode_batch = _make_decoder(ranks_bc.value)
        return lambda ids: [decode_batch(ids)]

    return derive_columns(
        df, F.col("token_ids").cast("array<int>"), init_task, "decoded binary"
    )


def make_pretokenizer(pattern: str) -> Callable[[pa.Array], Iterator[list[str]]]:
    """Build a regex pre-tokenizer that treats characters added after Unicode 16.0 as unassigned."""
    compiled = regex.compile(pattern)
    newer_chars = (
        "["
        + "".join(regex.sub(r"\w+", r"\\x{\g<0>}", NEWER_LETTERS_AND_DIGITS).split())
        + "]"
    )

    def pretokenize(texts: pa.Array) -> Iterator[list[str]]:
        for text, has_newer_chars in zip(
            decode_texts(texts), pc.match_substring_regex(texts, newer_chars)
        ):
            if has_newer_chars.as_py():
                masked = pc.replace_substring_regex(text, newer_chars, "\uffff").as_py()
                yield [
                    text[slice(*match.span())] for match in compiled.finditer(masked)
                ]
            else:
                # Releasing the GIL around every match would only add overhead.
                yield compiled.findall(text, concurrent=False)

    return pretokenize


def _make_encoder(
    ranks: dict[bytes, int], pattern: str
) -> Callable[[pa.Array], pa.Array]:
    pretokenize = make_pretokenizer(pattern)
    encoder = PrefixEncoder(ranks)
    ids_cache = _BoundedCache(
        lambda pretoken: array("i", encoder.encode(pretoken.encode())).tobytes(),
        weight=lambda pretoken: 1 + len(pretoken) // 32,
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        packed = [
            b"".join(map(ids_cache.__getitem__, pretokens))
            for pretokens in pretokenize(texts)
        ]
        offsets = lengths_to_offsets([len(ids) // 4 for ids in packed])
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    return encode_batch


def _make_decoder(ranks: dict[bytes, int]) -> Callable[[pa.Array], pa.Array]:
    token_by_id = {rank: token for token, rank in ranks.items()}
    unknown_id = max(token_by_id) + 1
    tokens = pa.array(
        [token_by_id.get(rank) for rank in range(unknown_id + 1)], pa.binary()
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        token_bytes = tokens.take(np.minimum(ids.view(np.uint32), unknown_id))
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes, mask=id_lists.is_null()), b""
        )

    return decode_batch


class _BoundedCache(dict):
    """A memoization cache that is cleared once its total weight reaches ``MAX_CACHE_WEIGHT``."""

    def __init__(self, function: Callable, weight: Callable = lambda _: 1):
        self._function = function
        self._weight = weight
        self._held = 0

    def __missing__(self, key):
        if self._held >= MAX_CACHE_WEIGHT:
            self.clear()
            self._held = 0
        self._held += self._weight(key)
        self[key] = result = self._function(key)
        return result


class PrefixEncoder:
    """An incremental BPE encoder for a byte string that supports appends and edits."""

    def __init__(self, ranks: dict[bytes, int]):
        self._ranks = ranks
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._longest = max(map(len, ranks))
        self._may_follow = _BoundedCache(_TokenPairValidator(ranks, self._tokens))
        self._stems: dict[bytes, tuple[int, ...]] = {}
        self.data = b""
        # _last[i] is the id of the last token of data[:i].
        self._last = [_NO_TOKEN]

    def encode(self, pretoken: bytes) -> list[int]:
        """Encode one pre-token. If it is already in the vocabulary, return its id directly."""
        if pretoken in self._ranks:
            return [self._ranks[pretoken]]
        # New pre-tokens usually share a prefix with earlier ones, so reuse the cached prefix state.
        prefix = pretoken[:STEM_BYTES]
        self.data, self._last = pretoken, [*self._stems.get(prefix, [_NO_TOKEN])]
        self._advance(len(pretoken))
        if prefix not in self._stems and len(self._stems) < MAX_CACHE_WEIGHT:
            self._stems[prefix] = tuple(self._last[: STEM_BYTES + 1])
        return self.ids()

    def ids(self) -> list[int]:
        """Return the current token ids by backtracking through the stored last tokens."""
        ids, end = [], len(self.data)
        while end:
            ids.append(rank := self._last[end])
            end -= len(self._tokens[rank])
        return ids[::-1]

    def append(self, suffix: bytes) -> None:
        """Append bytes, computing only the new prefixes."""
        self.data += suffix
        self._advance(len(self.data))

    def replace(self, start: int, end: int, replacement: bytes) -> int:
        """Replace bytes [start, end) and return the number of prefixes recomputed.

        Prefixes before the edit stay valid. After it, recomputation stops once the last token is
        unchanged for a run as long as the longest token, since no later prefix can then differ.
        """
        old_tail = self._last[end:]
        tail_start = start + len(replacement)
        self.data = self.data[:start] + replacement + self.data[end:]
        del self._last[start + 1 :]
        self._advance(tail_start)
        recomputed = unchanged_run = 0
        while recomputed + 1 < len(old_tail) and unchanged_run < self._longest:
            recomputed += 1
            self._advance(tail_start + recomputed)
            unchanged_run = (
                unchanged_run + 1 if self._last[-1] == old_tail[recomputed] else 0
            )
        self._last += old_tail[recomputed + 1 :]
        return len(replacement) + recomputed

    def _advance(self, length: int) -> None:
        data = self.data
        last_ids = self._last
        get_rank = self._ranks.get
        is_valid_pair = self._may_follow
        for end in range(len(last_ids), length + 1):
            start, rank = end, None
            while rank is None or not is_valid_pair[last_ids[start] << _ID_BITS | rank]:
                start -= 1
                rank = get_rank(data[start:end])
            last_ids.append(rank)


class _TokenPairValidator:
    """Checks that BPE builds two adjacent tokens without any merge across their boundary."""

    def __init__(self, ranks: dict[bytes, int], tokens: dict[int, bytes]):
        self._ranks, self._tokens = ranks, tokens
        self._growth = _BoundedCache(lambda rank: _merge_history(tokens[rank], ranks))

    def __call__(self, pair: int) -> bool:
        left, right = divmod(pair, 1 << _ID_BITS)
        right_history = self._growth[right]
        if right_history[-1][0] != self._tokens[right]:
            return False
        if left == _NO_TOKEN:
            return True
        left_history, i, j = self._growth[left], 0, 0
        while True:
            (_, left_edge, left_rank), (right_edge, _, right_rank) = (
                left_history[i],
                right_history[j],
            )
            boundary_rank = self._ranks.get(left_edge + right_edge, math.inf)
            # Ties in rank go to the leftmost merge.
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            i, j = (i + 1, j) if left_rank <= right_rank else (i, j + 1)


def _merge_history(
    token: bytes, ranks: dict[bytes, int]
) -> list[tuple[bytes, bytes, float]]:
    """Return (first part, last part, next merge rank) for each step of merging a token's bytes."""
    parts = [token[pos : pos + 1] for pos in range(len(token))]
    history = []
    while True:
        merge_ranks = [ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
        rank = min(merge_ranks, default=math.inf)
        history.append((parts[0], parts[-1], rank))
        if rank == math.inf:
            return history
        pos = merge_ranks.index(rank)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
