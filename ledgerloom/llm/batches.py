"""Helpers for running NumPy and Arrow code over texts in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ledgerloom.llm.documents import named

# Target chunk size. Intermediate arrays are tens of times larger than the input text.
PIECE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text i consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_lowercase_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).cast(pa.binary()).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings; invalid UTF-8 bytes become replacement characters."""
    return [raw.decode(errors="replace") for raw in texts.cast(pa.binary()).to_pylist()]


def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``PIECE_BYTES`` in the last (text or list) column."""
    for batch in batches:
        values = batch.columns[-1]
        length_fn = (
            pc.list_value_length
            if pa.types.is_nested(values.type)
            else pc.binary_length
        )
        chunk_ids = np.cumsum(length_fn(values).fill_null(0).to_numpy()) // PIECE_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def derive_columns(
    df: DataFrame,
    source: Column,
    init_task: Callable[[], Callable[[pa.Array], list]],
    outputs: str,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Add or replace the columns in the DDL schema ``outputs``, computing them from ``source``.

    ``init_task`` is called once per task and returns a function that maps a chunk of ``source``
    to one array or list per output column.
    """
    added_schema = StructType.fromDDL(outputs)
    passthrough_cols = [
        name for name in df.columns if name.lower() not in [*added_schema.names, *drop]
    ]
    input_df = df.select(*map(named, passthrough_cols), source)
    schema = StructType(input_df.schema.fields[:-1] + added_schema.fields)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]

    def process_partition(batches):
        compute = init_task()
        for chunk in pieces(batches):
            *passthrough, values = chunk.columns
            computed = [
                pa.array(column, dtype)
                for column, dtype in zip(compute(values), arrow_types)
            ]
            yield pa.record_batch(passthrough + computed, names=schema.names)
        # Python workers are reused across tasks and would retain Arrow's freed buffers while idle.
        pa.default_memory_pool().release_unused()

    return input_df.toDF(
        *[f"c{i}" for i in range(len(passthrough_cols) + 1)]
    ).mapInArrow(process_partition, schema)
