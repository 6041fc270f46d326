"""Build the address-to-address edge table from inputs, outputs and labels.

An input references the output it *spends* by (``vin_txid``, ``vout``). The output it *pays* is the
output with the same index in its own transaction. An edge runs from the first address of the spent
output to the first address of the paid output.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.functions.documents import first_address
from ledgerloom.functions.time import utc_time
from ledgerloom.operators.joins import (
    join_dimension,
    semi_join,
    with_bloom_flag,
    anti_join,
)
from ledgerloom.sources.scratch import materialize

SPENT_OUTPUT_KEY = ["vin_txid", "vout"]
OUTPUT_KEY = ["txid", "vout"]
PAYMENT_COLUMNS = schemas.PAYMENTS.names


def _rekey_outputs(
    join_key: list[str], outputs: DataFrame, **aliases: str
) -> DataFrame:
    """Rename ``txid`` and ``n`` to the input-side join key and select the aliased columns."""
    column_mapping = {join_key[0]: "txid", join_key[1]: "n", **aliases}
    return outputs.select(
        *[F.col(old).alias(new) for new, old in column_mapping.items()]
    )


def with_output_address(outputs: DataFrame) -> DataFrame:
    """Return outputs with the single ``address`` they are credited to, which may be null."""
    return outputs.select(
        "txid", "n", "value", first_address(F.col("addresses")).alias("address")
    )


def filter_labelled_outputs(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep outputs whose address appears in ``labels``, even if its label is null."""
    return semi_join(with_output_address(outputs), labels.select("address"))


def join_input_senders(
    inputs: DataFrame, outputs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Join inputs to their sender address and spent value, keeping only senders in ``labels``.

    Duplicate inputs or outputs fan out in the join.
    """
    spent_outputs = _rekey_outputs(
        SPENT_OUTPUT_KEY,
        filter_labelled_outputs(outputs, labels),
        from_address="address",
        spent_value="value",
    )
    return inputs.join(spent_outputs, SPENT_OUTPUT_KEY).select(
        *inputs.columns, "from_address", "spent_value"
    )


def join_output_labels(outputs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per output and address label, with the value cast to a 32-bit float."""
    payments = (
        with_output_address(outputs)
        .withColumn("value", F.col("value").cast("float"))
        .dropna()
    )
    return join_dimension(payments, labels.dropna().distinct(), "address").distinct()


def get_transaction_dates(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``txid`` and block time (``date``)."""
    block_times = (
        blocks.select("block_hash", utc_time(F.col("time")).alias("date"))
        .dropna()
        .distinct()
    )
    return (
        join_dimension(transactions, block_times, "block_hash")
        .select("txid", "date")
        .distinct()
    )


def join_inputs_to_payments(
    inputs: DataFrame, payments: DataFrame, dates: DataFrame
) -> DataFrame:
    """Join inputs to their senders, receivers and dates to produce distinct edges.

    ``payments`` comes from ``join_output_labels`` and ``dates`` from ``get_transaction_dates``.
    """
    senders = _rekey_outputs(
        SPENT_OUTPUT_KEY, payments, from_address="address", label_x="label"
    )
    receivers = _rekey_outputs(
        OUTPUT_KEY, payments, to_address="address", label_y="label", value="value"
    )
    edges = join_dimension(
        join_dimension(inputs, senders, SPENT_OUTPUT_KEY), receivers, OUTPUT_KEY
    )
    return (
        join_dimension(edges, dates, "txid").select(*schemas.TRANSFERS.names).distinct()
    )


def build_edges(
    blocks: DataFrame,
    transactions: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Build the ledger's labelled, dated edges: one per input, label pair and block time.

    Outputs are filtered to labelled addresses before the join to inputs. Every lookup table is
    deduplicated, so rows that were loaded twice never cause join fan-out.
    """
    payments = join_output_labels(outputs, labels)
    return join_inputs_to_payments(
        inputs, payments, get_transaction_dates(transactions, blocks)
    )


def with_current_labels(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per payment and current label pair, with null for an unlabelled address."""
    payments = transfers.select(*PAYMENT_COLUMNS).distinct()
    address_labels = labels.select("address", "label")
    for address_col, label_col in (
        ("from_address", "label_x"),
        ("to_address", "label_y"),
    ):
        payments = join_dimension(
            payments,
            address_labels.dropna().distinct().toDF(address_col, label_col),
            address_col,
            "left",
        )
    return payments.select(*schemas.TRANSFERS.names)


def with_relabel_flag(
    transfers: DataFrame, stale_labels: DataFrame, duplicate_payments: DataFrame
) -> DataFrame:
    """Flag transfers that may need relabelling as ``in_doubt``, without shuffling them.

    Takes the results of ``find_stale_labels`` and ``find_duplicate_payments``. An unflagged row is
    the only row for its payment, and ``with_current_labels`` would return it unchanged.
    """
    flagged = with_bloom_flag(
        transfers.withColumn("digest", F.xxhash64(*PAYMENT_COLUMNS)),
        duplicate_payments,
        "repeated",
    )
    for address_col, label_col in (
        ("from_address", "label_x"),
        ("to_address", "label_y"),
    ):
        flagged = with_bloom_flag(
            flagged, stale_labels.toDF(address_col, label_col), f"stale_{label_col}"
        )
    relabel_expr = "repeated OR stale_label_x OR stale_label_y AS in_doubt"
    return flagged.selectExpr(*transfers.columns, relabel_expr)


def find_stale_labels(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Find (address, label) pairs in ``transfers`` that are not the address's only current label."""
    unpivot_expr = (
        "stack(2, from_address, label_x, to_address, label_y) AS (address, label)"
    )
    labels_by_address = labels.select("address", "label").dropna().groupBy("address")
    label_bounds = labels_by_address.agg(
        F.min("label").alias("label"), F.max("label").alias("last")
    )
    return anti_join(
        transfers.selectExpr(unpivot_expr).distinct(),
        label_bounds.filter("label = last").drop("last"),
    )


def find_duplicate_payments(transfers: DataFrame) -> DataFrame:
    """Return the hash (``digest``) of each payment that has more than one row."""
    counts = transfers.groupBy(F.xxhash64(*PAYMENT_COLUMNS).alias("digest")).count()
    return counts.filter("count > 1").select("digest")


def compute_edge_attrition(
    blocks: DataFrame,
    transactions: DataFrame,
    inputs: DataFrame,
    outputs: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Count the distinct inputs dropped at each step of building edges, and those retained."""
    labelled_addresses = (
        labels.dropna().groupBy("address").agg(F.lit(True).alias("labelled"))
    )
    flagged_outputs = join_dimension(
        with_output_address(outputs), labelled_addresses, "address", "left"
    )
    output_lookup = flagged_outputs.select(
        "txid", "n", F.isnotnull("labelled").alias("labelled")
    ).distinct()
    dated_transactions = semi_join(
        transactions, blocks.filter(F.isnotnull("time")).select("block_hash")
    )
    dated_txids = dated_transactions.groupBy("txid").agg(F.lit(True).alias("dated"))

    joined = join_dimension(
        inputs.distinct(),
        _rekey_outputs(SPENT_OUTPUT_KEY, output_lookup, sender="labelled"),
        SPENT_OUTPUT_KEY,
        "left",
    )
    joined = join_dimension(
        joined,
        _rekey_outputs(OUTPUT_KEY, output_lookup, receiver="labelled"),
        OUTPUT_KEY,
        "left",
    )
    joined = join_dimension(joined, dated_txids, "txid", "left")
    outcome = (
        F.when(F.isnull("sender"), "no_spent_output")
        .when(~F.col("sender"), "sender_unlabelled")
        .when(F.isnull("receiver"), "no_matching_output")
        .when(~F.col("receiver"), "receiver_unlabelled")
        .when(F.isnull("dated"), "no_date")
        .otherwise("kept")
    )
    return joined.groupBy(outcome.alias("outcome")).agg(
        F.count("*").alias("input_count")
    )


def find_label_conflicts(labels: DataFrame, outputs: DataFrame) -> DataFrame:
    """Find multi-label addresses, with the label a snapshot keeps and the distinct output count."""
    labels_by_address = labels.dropna().groupBy("address")
    conflicts = labels_by_address.agg(
        F.array_sort(F.collect_set("label")).alias("labels")
    )
    conflicts = materialize(conflicts.filter(F.array_size("labels") > 1))
    affected_outputs = semi_join(
        with_output_address(outputs), conflicts.select("address")
    )
    output_counts = affected_outputs.groupBy("address").agg(
        F.count_distinct("txid", "n").alias("output_count")
    )
    resolved = conflicts.withColumn("chosen_label", F.array_max("labels"))
    return resolved.join(output_counts, "address", "left").fillna(0)


def compute_address_balances(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Compute output counts and the received, spent and unspent value per address."""
    received_outputs = (
        with_output_address(outputs)
        .filter(F.isnotnull("address"))
        .dropDuplicates(["txid", "n"])
    )
    spends_by_output = inputs.groupBy(
        F.col("vin_txid").alias("txid"), F.col("vout").alias("n")
    )
    joined = received_outputs.join(
        spends_by_output.agg(F.lit(True).alias("spent")), ["txid", "n"], "left"
    )
    is_spent = F.isnotnull("spent")
    return joined.groupBy("address").agg(
        F.count("*").alias("output_count"),
        F.count_if(~is_spent).alias("unspent_count"),
        F.sum("value").alias("received_value"),
        F.sum(F.when(is_spent, F.col("value")).otherwise(0.0)).alias("spent_value"),
        F.sum(F.when(~is_spent, F.col("value")).otherwise(0.0)).alias("unspent_value"),
    )
