"""Transaction fees and address clusters, derived by joining inputs to the outputs they spend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.graph.undirected import connected_components, with_component_root
from ledgerloom.operators.edges import SPENT_OUTPUT_KEY, with_output_address
from ledgerloom.operators.joins import join_dimension
from ledgerloom.sources.scratch import materialize, materialize_with_metrics


def compute_transaction_fees(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return the input totals, output totals and fee of each spending transaction.

    The fee is null if any input is unresolved or the transaction has no stored outputs.
    """
    output_values = outputs.select("txid", "n", "value").distinct()
    input_values = join_dimension(
        inputs.distinct(),
        output_values.toDF(*SPENT_OUTPUT_KEY, "value"),
        SPENT_OUTPUT_KEY,
        "left",
    )
    input_totals = input_values.groupBy("txid").agg(
        F.count("*").alias("input_count"),
        F.count_if(F.isnull("value")).alias("unresolved_inputs"),
        F.sum("value").alias("input_value"),
    )
    output_totals = output_values.groupBy("txid").agg(
        F.count("*").alias("output_count"), F.sum("value").alias("output_value")
    )
    is_complete = (F.col("unresolved_inputs") == 0) & (F.col("output_count") > 0)
    fee = F.when(is_complete, F.round(F.col("input_value") - F.col("output_value"), 8))
    return (
        input_totals.join(output_totals, "txid", "left")
        .fillna(0)
        .withColumn("fee", fee)
    )


def cluster_addresses(
    inputs: DataFrame, outputs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Cluster addresses by common input ownership and assign each cluster its most frequent label.

    Each sender is linked to the transaction's minimum sender address, so the number of edges is
    linear in the number of inputs.
    """
    output_addresses = (
        with_output_address(outputs).select("txid", "n", "address").dropna()
    )
    resolved_inputs = join_dimension(
        inputs,
        output_addresses.distinct().toDF(*SPENT_OUTPUT_KEY, "address"),
        SPENT_OUTPUT_KEY,
    )
    senders = materialize_with_metrics(resolved_inputs.select("txid", "address"))
    min_senders = senders.rows.groupBy("txid").agg(F.min("address").alias("leader"))
    components = connected_components(
        join_dimension(senders.rows, min_senders, "txid").drop("txid")
    )
    addresses = output_addresses.select(F.col("address").alias("node")).distinct()
    members = materialize(
        with_component_root(addresses, components.rows).toDF("address", "cluster")
    )
    senders.discard()
    components.discard()

    cluster_sizes = members.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    label_counts = (
        members.join(labels.dropna().distinct(), "address")
        .groupBy("cluster", "label")
        .count()
    )
    top_label = F.max(F.struct("count", "label"))["label"].alias("cluster_label")
    cluster_summary = cluster_sizes.join(
        label_counts.groupBy("cluster").agg(top_label), "cluster", "left"
    )
    return join_dimension(members, cluster_summary, "cluster").select(
        "address", *cluster_summary.columns
    )
