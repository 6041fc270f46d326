"""A small test ledger in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed responses.
"""

from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq

from ledgerloom import schemas
from ledgerloom.sources.literals import to_arrow_table
from tests.support import make_rpc_response, make_response_rows

SECONDS_PER_DAY = 86_400
SOLSTICE_2022 = 1_671_580_800
BASE_HEIGHT = 700_000
COMPOSED, DECOMPOSED = "caf\xe9", "cafe\u0301"
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
HIGH_LETTER, EMOJI = "\uff5e", "\U0001f4b0"

BLOCKS = [
    (0, "genesis", 0, 1),
    (BASE_HEIGHT - 2, "b1", SOLSTICE_2022 - SECONDS_PER_DAY, 2),
    (BASE_HEIGHT - 2, "b1", SOLSTICE_2022 - SECONDS_PER_DAY, 2),
    (BASE_HEIGHT - 1, "b2", SOLSTICE_2022, 9),
    (BASE_HEIGHT, "b3", SOLSTICE_2022 + 1, None),
    (BASE_HEIGHT + 1, "b4", None, 2),
    (BASE_HEIGHT + 2, None, SOLSTICE_2022 + 3 * SECONDS_PER_DAY, 1),
    (BASE_HEIGHT + 4, "b5", SOLSTICE_2022 + 4 * SECONDS_PER_DAY, 1),
    (BASE_HEIGHT + 5, "b6", 2**32, 1),
    (BASE_HEIGHT + 6, "b7", SOLSTICE_2022 + 5 * SECONDS_PER_DAY, 3),
    (BASE_HEIGHT + 6, "b7", SOLSTICE_2022 + 5 * SECONDS_PER_DAY, 3),
    (BASE_HEIGHT + 7, None, None, None),
    (BASE_HEIGHT + 8, "b8", SOLSTICE_2022 + 6 * SECONDS_PER_DAY, 1),
    (BASE_HEIGHT + 27, "b7", SOLSTICE_2022 + 7 * SECONDS_PER_DAY, 3),
    (BASE_HEIGHT + 28, "b9", SOLSTICE_2022 + 8 * SECONDS_PER_DAY, 1),
]

TRANSACTIONS = [
    (BASE_HEIGHT - 2, "b1", "mint", True),
    (BASE_HEIGHT - 2, "b1", "t1", False),
    (BASE_HEIGHT - 2, "b1", "t1", False),
    (BASE_HEIGHT - 1, "b2", "t2", False),
    (BASE_HEIGHT - 1, "b2", "t1", False),
    (BASE_HEIGHT - 1, "b2", None, False),
    (BASE_HEIGHT - 1, None, "t3", False),
    (BASE_HEIGHT, "b3", "t4", False),
    (BASE_HEIGHT, "b3", "t4", True),
    (BASE_HEIGHT, "b3", "reward", True),
    (BASE_HEIGHT + 1, "b4", "t5", False),
    (BASE_HEIGHT + 1, "b4", "t6", False),
    (BASE_HEIGHT + 3, "orphan", "t7", False),
    (BASE_HEIGHT + 4, "b5", None, True),
    (BASE_HEIGHT + 5, "b6", "t8", False),
]

INPUTS = [
    ("t1", "mint", 0),
    ("t1", "mint", 0),
    ("t1", "mint", 1),
    ("t1", "mint", 2),
    ("t1", "mint", 3),
    ("t1", "mint", 4),
    ("t2", "t1", 0),
    ("t2", "t1", 1),
    ("t2", "t4", 0),
    ("t3", "t2", 0),
    ("t4", "t2", 0),
    ("t4", "t2", 7),
    ("t5", "t4", 0),
    ("t5", "nowhere", 0),
]

OUTPUTS = [
    ("mint", 50.0, 0, ["A"]),
    ("mint", 50.0, 0, ["A"]),
    ("mint", 1.0, 1, ["B", "A"]),
    ("mint", 0.0, 2, []),
    ("mint", 2.0, 3, ["A"]),
    ("mint", 2.0, 4, ["A"]),
    ("t1", 16.00000001, 0, ["B"]),
    ("t1", 3.0, 1, ["B"]),
    ("t1", 4.0, 2, None),
    ("t1", 4.0, 3, ["unlabelled"]),
    ("t2", 0.1, 0, ["C", "C", None, ""]),
    ("t2", 5.0, 1, [None, "A"]),
    ("t3", 6.0, 0, ["A"]),
    ("t4", 7.0, 0, ["B"]),
    ("t5", 8.0, 0, ["C"]),
    ("t6", 9.0, 0, ["a"]),
    ("t6", 9.0, 0, ["a"]),
    ("t8", 1.5, 5, None),
    ("stray", 1.0, 0, ["A"]),
]

LABELS = [
    ("A", "exchange"),
    ("A", "exchange"),
    ("B", COMPOSED),
    ("B", DECOMPOSED),
    ("B", None),
    ("C", ' shop, "outlet" '),
    ("unlabelled", None),
    (None, "mixer"),
    (None, None),
    ("", ""),
    ("address", "label"),
    ("#D", "two\nlines\r\nand\rmore"),
    (" E ", "back\\slash\\"),
    ("F", '""'),
    ("G", " "),
    ("G", "\t" + EMOJI * 400),
    ("\ufeffH", "null"),
    ("I", "nul\x00byte"),
]


def _make_transfers():
    first_cycle = [
        ("A", "B"),
        ("B", "C"),
        ("C", "A"),
        ("A", "C"),
        ("C", "C"),
        ("A", "B"),
        ("A", "B"),
    ]
    second_cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("C", "x")]
    diamond = [
        ("z", "a_b"),
        ("z", "a"),
        ("a_b", "c"),
        ("a", "b_c"),
        ("a", "c"),
        ("", "A"),
    ]
    unicode_edges = [(HIGH_LETTER, EMOJI), (EMOJI, HIGH_LETTER), ("alone", "alone")]
    labels = [
        "wallet",
        "Wallet",
        " wallet",
        COMPOSED,
        DECOMPOSED,
        HIGH_LETTER,
        EMOJI,
        "",
        "mixer",
    ]
    rows = []
    for year in (2013, 2022):
        # The third timestamp falls in the America/New_York daylight saving time gap.
        dates = [
            datetime(year - 1, 12, 21),
            datetime(year, 12, 21),
            datetime(year, 3, 10 if year == 2013 else 13, 2, 30),
            datetime(year, 12, 20, 0, 0, 0, 1),
            datetime(year, 12, 20),
        ]
        for i, (sender, receiver) in enumerate(
            first_cycle + second_cycle + diamond + unicode_edges
        ):
            value = [0.0, 0.1, 1e-8, 21e6][i % 4]
            rows.append(
                (f"t{i // 2}", sender, labels[i % 9], receiver, labels[i % 4], value)
            )
            rows[-1] += (dates[i % 5],)
    rows.append(
        (
            "late",
            "A",
            "wallet",
            "outside",
            "mixer",
            1.0,
            datetime(2013, 12, 21, 0, 0, 1),
        )
    )
    rows.append(("only", "A", "wallet", "A", "mixer", 1.0, datetime(2017, 1, 1)))
    return rows


MALFORMED_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    '[{"result": 1}]',
    "<html>busy</html>",
    '{"result": {"tx": [{"txid": "cut',
    '{"result": 999999999} trailing',
    "{'result': 999999999}",
    "{}",
    make_rpc_response(None),
    make_rpc_response(999_999_999, {"code": -28, "message": "warming up"}),
    make_rpc_response(None, {"code": "7"}),
    make_rpc_response(None, {"code": 1.5}),
    make_rpc_response(None, "plain text"),
    make_rpc_response(None, False),
]


def _make_stats_response(block_hash, time=1, txs=1):
    return make_rpc_response({"blockhash": block_hash, "time": time, "txs": txs})


def _make_transaction(txid, value=1):
    scripts = [
        {"addresses": ["B", "A"], "address": "ignored"},
        {"addresses": None, "address": "C"},
        {"addresses": [], "address": "dropped"},
        {"address": ""},
        {},
        None,
    ]
    outputs = [
        {"value": value, "n": n, "scriptPubKey": script}
        for n, script in enumerate(scripts)
    ]
    inputs = [
        {"txid": "p", "vout": 0},
        {"txid": "p", "vout": 0},
        {"txid": "q"},
        {"coinbase": "00"},
    ]
    return {
        "txid": txid,
        "vin": inputs,
        "vout": [*outputs, {"scriptPubKey": {"address": "D"}}],
    }


_BLOCK_TRANSACTIONS = [
    {"txid": "n0", "vin": [{"coinbase": ""}]},
    {"txid": "n1", "vin": []},
    {"txid": "n1", "vin": []},
    {"txid": "n2"},
    {"vin": [{"coinbase": None}]},
    _make_transaction("n3"),
    _make_transaction(None),
]

TIP_RESPONSES = make_response_rows(
    *[(body,) for body in MALFORMED_BODIES],
    (make_rpc_response(BASE_HEIGHT + 32),),
    (make_rpc_response(BASE_HEIGHT + 30),),
)

STATS_RESPONSES = make_response_rows(
    *[(BASE_HEIGHT + 29, body) for body in MALFORMED_BODIES],
    (BASE_HEIGHT + 29, _make_stats_response("incomplete", txs=None)),
    (BASE_HEIGHT + 29, _make_stats_response("b10")),
    (BASE_HEIGHT + 29, _make_stats_response("rival")),
    (BASE_HEIGHT + 32, _make_stats_response("b11")),
    (BASE_HEIGHT + 33, _make_stats_response("beyond the tip")),
    (BASE_HEIGHT + 3, _make_stats_response("gap")),
    (BASE_HEIGHT + 1, _make_stats_response("repair")),
    (BASE_HEIGHT - 2, _make_stats_response("already stored")),
    (-5, _make_stats_response("below all")),
)

BLOCK_RESPONSES = make_response_rows(
    *[(BASE_HEIGHT + 6, "b7", body) for body in MALFORMED_BODIES],
    (
        BASE_HEIGHT + 6,
        "b7",
        make_rpc_response({"hash": "b7", "tx": _BLOCK_TRANSACTIONS}).replace(
            ", ", ",\r\n"
        ),
    ),
    (
        BASE_HEIGHT + 6,
        "b7",
        make_rpc_response(
            {"hash": "b7", "tx": [_make_transaction("later"), _make_transaction("n3")]}
        ),
    ),
    (BASE_HEIGHT + 8, "b8", make_rpc_response({"hash": "b8"})),
    (
        BASE_HEIGHT + 8,
        "b8",
        make_rpc_response({"hash": "b8", "tx": [{"txid": "too late"}]}),
    ),
    (BASE_HEIGHT + 15, "b9", make_rpc_response(None, {"code": -1})),
    (BASE_HEIGHT + 15, "b9", make_rpc_response({"tx": [{"txid": "no hash"}]})),
    (BASE_HEIGHT + 16, "unknown", make_rpc_response(None)),
    (
        BASE_HEIGHT + 29,
        "b10",
        make_rpc_response({"hash": "b10", "tx": [{"txid": "tonight"}]}),
    ),
    (
        BASE_HEIGHT - 1,
        "b2",
        make_rpc_response({"hash": "b2", "tx": [{"txid": "t2"}, *_BLOCK_TRANSACTIONS]}),
    ),
)

TX_RESPONSES = make_response_rows(
    *[("t4", body) for body in MALFORMED_BODIES],
    ("t4", make_rpc_response(_make_transaction("t4", 0.25))),
    ("t4", make_rpc_response(_make_transaction("t4", 99.0))),
    ("t5", make_rpc_response(_make_transaction(None))),
    ("t6", make_rpc_response({})),
    ("t6", make_rpc_response(_make_transaction("t6"))),
    ("reward", make_rpc_response(_make_transaction("reward"))),
    ("t1", make_rpc_response(_make_transaction("t1"))),
)

REVIEW_REQUESTS = [(1, ["B", None, "nobody", "B", " A", "", EMOJI]), (2, []), (3, None)]


def _make_gat_weights():
    rng = np.random.default_rng(0)
    classes = ["wallet", "mixer", COMPOSED, EMOJI, "e", "f", "g", "h"]
    layers = {1: ([f"hidden {index}" for index in range(16)], 2), 2: (classes, 16)}
    return [
        (
            name,
            layer,
            index,
            rng.normal(size=input_dim).tolist(),
            *rng.normal(size=3).tolist(),
        )
        for layer, (names, input_dim) in layers.items()
        for index, name in enumerate(names)
    ][::-1]


TABLES = {
    "chain_blocks": (BLOCKS, schemas.BLOCKS),
    "chain_transactions": (TRANSACTIONS, schemas.TRANSACTIONS),
    "tx_inputs": (INPUTS, schemas.INPUTS),
    "tx_outputs": (OUTPUTS, schemas.OUTPUTS),
    "address_behavior": (LABELS, schemas.LABELS),
    "address_transfers": (_make_transfers(), schemas.TRANSFERS),
    "review_requests": (REVIEW_REQUESTS, schemas.REVIEW_REQUESTS),
    "attention_weights": (_make_gat_weights(), schemas.GAT_WEIGHTS),
    "tip_responses": (TIP_RESPONSES, schemas.TIP_RESPONSES),
    "block_stats_responses": (STATS_RESPONSES, schemas.BLOCK_STATS_RESPONSES),
    "block_responses": (BLOCK_RESPONSES, schemas.BLOCK_RESPONSES),
    "tx_responses": (TX_RESPONSES, schemas.TX_RESPONSES),
}


def write(output_dir: Path, only=tuple(TABLES)) -> str:
    """Write all tables to ``output_dir``; tables not listed in ``only`` are written empty."""
    for name, (rows, schema) in TABLES.items():
        table = to_arrow_table(rows[::-1] if name in only else [], schema)
        (output_dir / f"{name}.parquet").mkdir()
        pq.write_table(table, output_dir / f"{name}.parquet" / "rows.parquet")
    return str(output_dir)
