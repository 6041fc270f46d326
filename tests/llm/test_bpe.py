import random
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken

from ledgerloom.llm import bpe
from ledgerloom.llm.queries import load_default_vocabulary
from ledgerloom.sources.literals import create_dataframe
from tests.llm.support import (
    assert_conflicting_columns_unchanged,
    documents,
    make_edge_case_rows,
    make_random_text,
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


def reference_bpe_encode(data, ranks):
    parts = [data[i : i + 1] for i in range(len(data))]
    while merges := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(merges)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[part] for part in parts]


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(0)
    fragments = [
        *map(chr, range(0x250)),
        *"  　﻿中文한글😀٣१",
        "'s",
        "'LL",
        "  ",
        " \n",
    ]
    fragments += ["\u0558's", "\U00011de0's"]
    texts = ["".join(rng.choices(fragments, k=200)) for _ in range(60)]
    texts += [
        "a" * 20_000,
        " " * 999 + "x",
        "=" * 777,
        "<|endoftext|>",
        "1234567890" * 30,
    ]
    rows = [
        (doc_id, text, "a") for doc_id, text in enumerate(texts)
    ] + make_edge_case_rows()
    reference = tiktoken.Encoding(
        "known",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    result = bpe.decode(
        bpe.encode(documents(spark, rows), vocabulary), vocabulary
    ).collect()
    assert Counter(
        (r.doc_id, tuple(r.token_ids), bytes(r.decoded)) for r in result
    ) == Counter(
        (doc_id, tuple(reference.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text, _ in rows
    )
    assert_conflicting_columns_unchanged(result)


@pytest.mark.parametrize("kind", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(kind):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "bytes", pat_str=kind, mergeable_ranks=ranks, special_tokens={}
    )
    [matches] = bpe.make_pretokenizer(kind)(pa.array([all_chars]))
    assert set(matches) == set(reference.decode(reference.encode_ordinary(all_chars)))


@pytest.mark.parametrize("seed", range(10))
def test_append_and_replace_match_reference_with_random_ranks(seed):
    rng = random.Random(seed)

    def make_random_bytes(max_length):
        return bytes(rng.choices(b"abc", k=rng.randint(0, max_length)))

    tokens = dict.fromkeys(
        [b"a", b"b", b"c", *filter(None, (make_random_bytes(5) for _ in range(60)))]
    )
    ranks = {token: rank for rank, token in enumerate(tokens)}
    encoder, data = bpe.PrefixEncoder(ranks), b""
    for _ in range(30):
        suffix = make_random_bytes(6)
        replacement = make_random_bytes(3)
        encoder.append(suffix)
        data += suffix
        assert encoder.ids() == reference_bpe_encode(data, ranks)
        start = rng.randint(0, len(data))
        end = min(start + rng.randint(0, 3), len(data))
        encoder.replace(start, end, replacement)
        data = data[:start] + replacement + data[end:]
        assert encoder.ids() == reference_bpe_encode(data, ranks)


def test_replace_reencodes_only_nearby_bytes(vocabulary):
    encoder = bpe.PrefixEncoder(vocabulary.ranks)
    encoder.append(make_random_text(0, 2000).encode())
    assert encoder.replace(500, 503, b"edit") < 200


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [(None,), ([0, None],), ([-1],), ([10**6],), ([],)]
    decoded_df = bpe.decode(
        create_dataframe(spark, rows, "token_ids array<int>").coalesce(1), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        None,
        None,
        None,
        b"",
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
