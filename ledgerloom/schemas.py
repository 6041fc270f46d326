"""Schemas for the stored tables and the node's JSON results."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _build_response_schema(**request_columns: DataType) -> StructType:
    return build_schema(
        response_id=LONG,
        **request_columns,
        attempt=INT,
        received_at=TIMESTAMP,
        body=TEXT
    )


BLOCKS = build_schema(height=LONG, block_hash=TEXT, time=LONG, tx_count=INT)
TRANSACTIONS = build_schema(
    height=LONG, block_hash=TEXT, txid=TEXT, is_coinbase=BooleanType()
)
INPUTS = build_schema(txid=TEXT, vin_txid=TEXT, vout=INT)
OUTPUTS = build_schema(txid=TEXT, value=DOUBLE, n=INT, addresses=ArrayType(TEXT))
LABELS = build_schema(address=TEXT, label=TEXT)
TRANSFERS = build_schema(
    txid=TEXT,
    from_address=TEXT,
    label_x=TEXT,
    to_address=TEXT,
    label_y=TEXT,
    value=FloatType(),
    date=TIMESTAMP,
)
PAYMENTS = StructType(
    [field for field in TRANSFERS if not field.name.startswith("label")]
)
REPLACED_BLOCKS = build_schema(height=LONG, block_hash=TEXT, old_hash=TEXT)
DAILY_SUMMARY = build_schema(
    date=DateType(), block_count=LONG, transaction_count=LONG, address_count=LONG
)
ADDRESS_TOTALS = build_schema(
    address=TEXT,
    incoming_value=DOUBLE,
    outgoing_value=DOUBLE,
    label=TEXT,
    first_date=TIMESTAMP,
    last_date=TIMESTAMP,
)
REVIEW_REQUESTS = build_schema(request_id=LONG, addresses=ArrayType(TEXT))
GAT_WEIGHTS = build_schema(
    unit_name=TEXT,
    layer=INT,
    unit_index=INT,
    weights=ArrayType(DOUBLE),
    att_src=DOUBLE,
    att_dst=DOUBLE,
    bias=DOUBLE,
)
QUARANTINE = build_schema(
    source_table=TEXT, response_id=LONG, reason=TEXT, error_code=LONG, body=TEXT
)

TIP_RESPONSES = _build_response_schema()
BLOCK_STATS_RESPONSES = _build_response_schema(height=LONG)
BLOCK_RESPONSES = _build_response_schema(height=LONG, block_hash=TEXT)
TX_RESPONSES = _build_response_schema(txid=TEXT)

# Schemas for a response's `result`. Each job declares only the fields it needs; the parser
# skips the rest.
_VIN = ArrayType(build_schema(txid=TEXT, vout=INT))
_VOUT = ArrayType(
    build_schema(
        value=DOUBLE,
        n=INT,
        scriptPubKey=build_schema(addresses=ArrayType(TEXT), address=TEXT),
    )
)
TIP_RESULT = LONG
BLOCK_STATS_RESULT = build_schema(blockhash=TEXT, time=LONG, txs=INT)
BLOCK_RESULT = build_schema(
    hash=TEXT,
    tx=ArrayType(build_schema(txid=TEXT, vin=ArrayType(build_schema(coinbase=TEXT)))),
)
TX_RESULT = build_schema(txid=TEXT, vin=_VIN, vout=_VOUT)
TX_INPUTS_RESULT = build_schema(txid=TEXT, vin=_VIN)
TX_OUTPUTS_RESULT = build_schema(txid=TEXT, vout=_VOUT)
BLOCK_INPUTS_RESULT = build_schema(hash=TEXT, tx=ArrayType(TX_INPUTS_RESULT))
BLOCK_OUTPUTS_RESULT = build_schema(hash=TEXT, tx=ArrayType(TX_OUTPUTS_RESULT))
