"""Vectorized tokenization of text batches into lowercase terms."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.batches import TokenizedTexts

LETTERS = string.ascii_lowercase
LETTERS_AND_DIGITS = string.ascii_lowercase + string.digits


def split_terms(texts: pa.Array, alphabet: str) -> TokenizedTexts:
    """Lowercase A-Z and tokenize into maximal runs of ``alphabet`` and non-ASCII characters."""
    is_term_byte = np.arange(256) >= 128
    is_term_byte[list(alphabet.encode())] = True

    lowercased = pc.ascii_lower(texts).cast(pa.large_binary())
    _, offsets, content = lowercased.buffers()
    offsets = np.frombuffer(offsets, np.int64)[lowercased.offset :][
        : len(lowercased) + 1
    ]
    content = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    in_term = is_term_byte[content]
    prev_in_term = np.append(False, in_term)
    prev_in_term[offsets] = False
    is_term_start = in_term & ~prev_in_term[:-1]
    term_offsets = np.flatnonzero(np.append(is_term_start[in_term], True))
    buffers = [None, pa.py_buffer(term_offsets), pa.py_buffer(content[in_term])]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(term_offsets) - 1, buffers
    ).dictionary_encode()
    bounds = np.searchsorted(np.flatnonzero(is_term_start), offsets)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy().astype(np.int64), bounds
    )
