"""Apply a new label list to the stored edge table and the snapshots derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.time import DECAY_RATE
from ledgerloom.operators.edges import (
    PAYMENT_COLUMNS,
    find_duplicate_payments,
    find_stale_labels,
    with_relabel_flag,
    with_current_labels,
)
from ledgerloom.operators.joins import union_by_name, anti_join
from ledgerloom.operators.transfers import YEAR_COLUMN, explode_by_year
from ledgerloom.plans.derived import rebalance_by_month
from ledgerloom.plans.snapshots import SnapshotStore
from ledgerloom.sources.scratch import materialize_with_metrics
from ledgerloom.sources.table import Table


def relabel_edges(
    labels: DataFrame,
    edges: Table,
    unlabelled_table: Table,
    snapshots: SnapshotStore,
    decay_rate: float = DECAY_RATE,
) -> list[int]:
    """Replace all labels in the edge table with ``labels`` and return the rebuilt years.

    Payments with an unlabelled sender or receiver are deduplicated and moved to
    ``unlabelled_table``. Only yearly snapshots whose rows change are rebuilt; snapshots of other
    periods are untouched. Rows known to be unaffected are copied without a shuffle.

    Any state derived from the old table is persisted before that table is replaced, so the job
    can be safely rerun after a failure at any point. Applying a label list is idempotent.
    """
    edges.finish_swap()
    is_labelled = F.isnotnull("label_x") & F.isnotnull("label_y")
    stale = materialize_with_metrics(find_stale_labels(edges.read(), labels))
    duplicates = materialize_with_metrics(find_duplicate_payments(edges.read()))
    flagged = with_relabel_flag(edges.read(), stale.rows, duplicates.rows)
    candidates = flagged.filter("in_doubt").drop("in_doubt")
    relabelled = materialize_with_metrics(with_current_labels(candidates, labels))
    labelled = relabelled.rows.filter(is_labelled)
    if changed_years := _find_changed_years(candidates, labelled):
        unlabelled = (
            relabelled.rows.filter(~is_labelled).select(*PAYMENT_COLUMNS).distinct()
        )
        unlabelled_table.append(anti_join(unlabelled, unlabelled_table.read_or_empty()))
        snapshots.mark_stale(changed_years)
        edges.replace(
            union_by_name(
                [flagged.filter("NOT in_doubt"), rebalance_by_month(labelled)]
            )
        )
    for intermediate in (stale, duplicates, relabelled):
        intermediate.discard()
    return snapshots.rebuild_stale(edges, decay_rate)


def _find_changed_years(old: DataFrame, new: DataFrame) -> list[int]:
    """Return the years that differ, comparing sums of row hashes to avoid shuffling the rows."""
    row_hash = F.xxhash64(*old.columns).cast("decimal(28)")
    signed = union_by_name(
        [old.withColumn("digest", -row_hash), new.withColumn("digest", row_hash)]
    )
    diffs = (
        explode_by_year(signed)
        .groupBy(YEAR_COLUMN)
        .agg(F.sum("digest").alias("difference"))
    )
    return sorted(row[YEAR_COLUMN] for row in diffs.filter("difference != 0").collect())
